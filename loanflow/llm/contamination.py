"""Benchmark passages in a corpus, found through a positional inverted index.

For every phrase of the benchmark the two terms that are rarest in the corpus are looked
up. The index stores their postings: term, document, positions. Lists shifted by the
terms' places in the phrase are intersected, which leaves the places where the phrase can
start; the words there are then compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.words import (PUNCTUATION, WORD_MULTIPLIER, Words, sequence_hashes, span_hashes, split_words,
                                windows)
from loanflow.operators.components import staged
from loanflow.session import work_dir

#: Benchmark words that are looked up at a time; it bounds what the tasks get (8 bytes each).
BLOCK_WORDS = 1_000_000


def _item_phrases(words: Words, length: int):
    """Row, hash, length and word hashes of the phrases of each item; a shorter item is one phrase."""
    rows, within, hashes = windows(words, length)
    for row, start, phrase in zip(rows, within, hashes):
        at = words.first[row] + start
        yield row, phrase, words.hashes[at: at + length]
    whole = sequence_hashes(words)
    for row in np.flatnonzero((np.diff(words.first) < length) & (np.diff(words.first) > 0)):
        yield row, whole[row], words.hashes[words.first[row]: words.first[row + 1]]


def _phrase_table(benchmark: DataFrame, length: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            items = batch.column(0).to_pylist()
            for words in split_words(batch.column(1), PUNCTUATION, lower=True):
                own = items[words.rows]
                found = [(int(p.view(np.int64)), len(t), own[r], t.view(np.int64)) for r, p, t in _item_phrases(words, length)]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string()),
                     pa.array(columns[3], pa.list_(pa.int64()))], ["phrase", "length", "item_id", "terms"])

    return benchmark.mapInArrow(cut, "phrase long, length int, item_id string, terms array<long>")


def _term_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Occurrences of each of the sorted ``terms`` in all texts."""
    def count(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for words in split_words(batch.column(1), PUNCTUATION, lower=True):
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                total += np.bincount(place[terms[place] == words.hashes], minlength=len(terms))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    counts = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms), np.int64)
    total[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return total


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Postings of the sorted ``terms`` in ``docs`` (doc_id, text): term, doc_id, positions."""
    def post(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(1), PUNCTUATION, lower=True):
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                at = np.flatnonzero(terms[place] == words.hashes)
                rows = np.searchsorted(words.first, at, "right") - 1
                order = np.lexsort((at, place[at], rows))
                at, rows, own = at[order], rows[order], place[at][order]
                new = np.ones(len(at), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (own[1:] != own[:-1])
                cuts = np.append(np.flatnonzero(new), len(at)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[own[new]].view(np.int64)), pa.array(ids[words.rows][rows[new]], pa.int64()),
                     pa.ListArray.from_arrays(cuts, pa.array(at - words.first[rows], pa.int32()))],
                    ["term", "doc_id", "positions"])

    return docs.mapInArrow(post, "term long, doc_id long, positions array<int>")


def phrase_places(docs: DataFrame, phrases: DataFrame, folder: str, slop: int = 0) -> DataFrame:
    """Places where phrases (phrase, length, terms) may start: phrase, length, doc_id, start.

    The two rarest terms of the phrase stand there at their distance, or within ``slop``
    words of it, which finds reworded passages (proximity matches).
    """
    table = phrases.select("phrase", "length", "terms").dropDuplicates(["phrase", "length"]).toArrow()  # one block
    if not table.num_rows:
        return docs.sparkSession.createDataFrame([], "phrase long, length int, doc_id long, start int")
    lists = [np.array(x, np.int64).view(np.uint64) for x in table["terms"].to_pylist()]
    terms = np.unique(np.concatenate(lists))
    counts, rarest = _term_counts(docs, terms), []
    for phrase, length, own in zip(table["phrase"].to_pylist(), table["length"].to_pylist(), lists):
        order = np.argsort(counts[np.searchsorted(terms, own)], kind="stable")
        one, two = int(order[0]), int(order[min(1, len(order) - 1)])
        if counts[np.searchsorted(terms, own[one])]:
            rarest.append((phrase, length, int(own[one].view(np.int64)), one, int(own[two].view(np.int64)), two))
    looked_up = docs.sparkSession.createDataFrame(
        rarest, "phrase long, length int, term long, place int, other_term long, other_place int")
    used = np.unique(np.array([x for r in rarest for x in (r[2], r[4])], np.int64).view(np.uint64))
    if not len(used):
        return looked_up.selectExpr("phrase", "length", "term as doc_id", "place as start")
    index = staged(build_index(docs, used), folder, "index")
    other = index.select(F.col("term").alias("other_term"), "doc_id", F.col("positions").alias("other_positions"))
    both = index.join(looked_up, "term").join(other, ["other_term", "doc_id"])
    starts = F.expr("transform(positions, p -> p - place)")
    others = F.expr("transform(other_positions, p -> p - other_place)")
    if slop:
        others = F.flatten(F.transform(others, lambda s: F.sequence(s - slop, s + slop)))
    return (both.select("phrase", "length", "doc_id", F.explode(F.array_intersect(starts, others)).alias("start"))
            .where("start >= 0"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of ``docs`` (doc_id long, text string) that lie in a passage of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased.
    A passage is ``window`` consecutive words of an item, or a shorter item as a whole.
    Returns for each row doc_id, n_words, n_hit, n_items, items_sha256 (item ids sorted as
    strings and joined by commas), contaminated, items.

    Null, empty and wordless texts have no words; items without words or item_id match
    nothing. A row without a doc_id is never contaminated; rows that repeat a doc_id are
    each compared with the passages found in any of them.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "contamination")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("string").alias("text")).dropna()
    phrases = staged(_phrase_table(items, window), folder, "phrases")
    size = phrases.agg(F.sum("length")).first()[0] or 0
    blocks = -(-size // (block_words * window)) or 1
    found = None
    for block in range(blocks):
        own = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        places = phrase_places(known, own, f"{folder}/block-{block}")
        found = places if found is None else found.unionByName(places)
    hits = (found.join(phrases.select("phrase", "length", "item_id").distinct(), ["phrase", "length"])
            .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "phrase", "item_id")).alias("places")))

    def verify(batches):
        names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"]
        for batch in batches:
            for words in split_words(batch.column(1), PUNCTUATION, lower=True):
                part = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
                out = []
                for row, places in enumerate(part.column(2)):
                    first, last = words.first[row], words.first[row + 1]
                    hit, names_found = np.zeros(last - first + 1, np.int64), set()
                    if places.is_valid:
                        flat = places.values
                        starts = flat.field("start").to_numpy() + first
                        stops = starts + flat.field("length").to_numpy()
                        inside = np.flatnonzero(stops <= last)
                        hashes = span_hashes(words.hashes, starts[inside], stops[inside], WORD_MULTIPLIER)
                        true = inside[hashes == flat.field("phrase").to_numpy()[inside].view(np.uint64)]
                        np.add.at(hit, starts[true] - first, 1)
                        np.add.at(hit, stops[true] - first, -1)
                        names_found = set(flat.field("item_id").take(pa.array(true)).to_pylist())
                    ids, n_hit = sorted(names_found), int((np.cumsum(hit[:-1]) > 0).sum())
                    out.append((int(last - first), n_hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                                n_hit > 0, ids))
                kinds = [pa.int64()] * 3 + [pa.string(), pa.bool_(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, t) for x, t in zip(zip(*out), kinds))], names)

    return docs.join(hits, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        verify, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
                "items array<string>")
