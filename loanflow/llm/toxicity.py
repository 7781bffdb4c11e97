"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are all words of the labelled examples, and those word beginnings that stand out in
toxic ones. A term weighs the more, the more it stands out. Each text is compared with the
labelled examples through an inverted index in blocks: the largest weight of a term within a
block bounds what the block can score, so blocks that cannot matter are never read, yet the
nearest examples are exact. They vote by their similarity and are returned as evidence.

Only a bounded number of labelled examples is used (``MOST_EXAMPLES``), of which near
copies count once when terms are weighed; document frequencies are those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.words import PUNCTUATION, Words, mix, split_words
from loanflow.operators.components import staged
from loanflow.session import work_dir

#: Labelled rows that are learned from, at most.
MOST_EXAMPLES = 12_000
#: Bytes of the word beginnings that can be terms besides whole words.
BEGINNINGS = (4, 5, 6)
#: How many standard errors a beginning must stand out by, and the fewest toxic examples with it.
STANDS_OUT, LEAST = 6.0, 4
#: Examples of one label are near copies if so many of their smallest word hashes are the same.
ALIKE = 8
#: Nearest examples that vote, and examples in a block of the index.
NEIGHBOURS, BLOCK = 15, 64
#: A term is common if more than one in so many examples has it.
COMMON = 12


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row within the slab and term hash of every word, then of every word beginning."""
    rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    all_rows, terms = [rows], [words.hashes]
    folded = words.data + np.uint8(32) * ((words.data >= 65) & (words.data <= 90))
    values = folded.astype(np.uint64) + np.uint64(1)
    for size in BEGINNINGS:
        long = words.stops - words.starts > size
        starts = words.starts[long]
        code = np.zeros(len(starts), np.uint64)
        for i in range(size):
            code = code << np.uint64(8) | values[starts + i] & np.uint64(255)
        all_rows.append(rows[long])
        terms.append(mix(code + np.uint64(size << 56)))
    return np.concatenate(all_rows), np.concatenate(terms)


def _vectors(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slab of texts: where each text begins in the next two, places in ``terms``, and how often."""
    for words in split_words(texts, PUNCTUATION, lower=True):
        rows, found = text_terms(words)
        if len(terms):
            place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            known = terms[place] == found
            rows, place = rows[known], place[known]
        else:
            rows = place = np.zeros(0, np.int64)
        size = max(len(terms), 1)
        keys, counts = np.unique(rows * size + place, return_counts=True)
        yield np.searchsorted(keys, np.arange(len(words.first)) * size), keys % size, counts


def _spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after the other."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Postings of example vectors by term, and for common terms the largest weight within each block of examples.

    The postings of a common term are spread out, one cell per example, so that whole blocks can be skipped or added.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int):
        order = np.lexsort((example, term))
        small = np.min_scalar_type(int(example.max()) if len(example) else 0)
        self.__setstate__((example[order].astype(small), weight[order].astype(np.float32),
                           np.searchsorted(term[order], np.arange(n_terms + 1)).astype(np.int32)))

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Only the postings travel to the tasks; blocks are found again there."""
        return self.example, self.weight, self.postings

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        self.example, self.weight, self.postings = state
        n_examples = int(self.example.max()) + 1 if len(self.example) else 0
        self.n_blocks = -(-n_examples // BLOCK)
        self.lengths = np.diff(self.postings)
        common = np.flatnonzero(self.lengths > n_examples // COMMON)
        self.row = np.full(len(self.lengths), -1)
        self.row[common] = np.arange(len(common))
        self.spread = np.zeros((len(common), self.n_blocks * BLOCK), np.float32)
        at = _spans(self.postings[common], self.postings[common + 1])
        self.spread[np.repeat(np.arange(len(common)), self.lengths[common]), self.example[at]] = self.weight[at]
        self.blocks = self.spread.reshape(len(common), self.n_blocks, BLOCK)
        self.largest = self.blocks.max(2)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above 0 (ties: the earlier ones), and their cosines."""
        rows = self.row[terms]
        rare, common = terms[rows < 0], rows[rows >= 0]
        at = _spans(self.postings[rare], self.postings[rare + 1])
        own = self.weight[at] * np.repeat(weights[rows < 0], self.lengths[rare])
        scores = np.bincount(self.example[at], own, self.n_blocks * BLOCK).astype(np.float64)
        asked = weights[rows >= 0]

        # Common terms can only matter in blocks whose bound reaches what k examples have so far.
        bounds = scores.reshape(-1, BLOCK).max(1) + asked @ self.largest[common]
        live = np.flatnonzero(bounds >= _reached(scores, k) - 1e-6)
        if len(live) < self.n_blocks / 4:
            scores.reshape(-1, BLOCK)[live] += np.einsum("t,tbe->be", asked, self.blocks[common[:, None], live])
            hits = np.flatnonzero((scores > 0) & (scores >= _reached(scores, k) - 1e-12))
            scores = scores[hits]
        else:
            # Single precision is fast and finds all that can be among the nearest; only those are scored exactly.
            rough, added = np.zeros((2, len(scores)), np.float32)
            for row, weight in zip(common, asked.astype(np.float32)):
                rough += np.multiply(self.spread[row], weight, out=added)
            rough += scores
            slack = 3e-7 * (len(common) + 3)  # over twice the rounding error of such a sum of at most 1
            hits = np.flatnonzero((rough > 0) & (rough >= _reached(rough, k) - slack))
            if len(hits) > k:
                hits = hits[rough[hits] >= np.partition(rough[hits], -k)[-k] - slack]
            scores = scores[hits] + asked @ self.spread[common[:, None], hits]
        best = np.lexsort((hits, -scores.round(12)))[:k]
        return hits[best], scores[best]


def _reached(scores: np.ndarray, k: int) -> float:
    """A score that at least k examples reach: the k-th largest of the blocks' best, or 0 if there are not so many blocks."""
    best = scores.reshape(-1, BLOCK).max(1)
    return float(np.partition(best, -k)[-k]) if len(best) >= k else 0.0


def _weigh(places: np.ndarray, counts: np.ndarray, importance: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * importance[places]
    return weights / (np.sqrt((weights ** 2).sum()) or 1.0)


def _learn_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all terms, and by how many standard errors each stands out in toxic examples.

    Near copies count once.
    """
    def identify(batches):
        for batch in batches:
            keys = [mix(np.unique(words.hashes[a:b])[:ALIKE]).sum(dtype=np.uint64)
                    for words in split_words(batch.column(2), PUNCTUATION, lower=True)
                     for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.array(keys, np.uint64).view(np.int64))],
                                             ["doc_id", "toxic", "lead"])

    single = (examples.mapInArrow(identify, "doc_id long, toxic int, lead long").groupBy("lead", "toxic")
              .agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(1).alias("counted")))
    own = examples.join(F.broadcast(single), "doc_id", "left").fillna(0, ["counted"])  # at most MOST_EXAMPLES rows
    totals = {r.toxic: r.n for r in own.groupBy("toxic").agg(F.sum("counted").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)

    def count(batches):
        for batch in batches:
            labels, counted = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for words in split_words(batch.column(2), PUNCTUATION, lower=True):
                rows, terms = text_terms(words)
                whole = np.arange(len(rows)) < len(words.hashes)
                order = np.lexsort((terms, rows))
                rows, terms, whole = rows[order], terms[order], whole[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
                rows, whole = rows[new], whole[new]
                terms, first, place = np.unique(terms[new], return_index=True, return_inverse=True)
                once = counted[words.rows][rows]
                sums = [np.bincount(place, x, len(terms)).astype(np.int64) for x in (once * labels[words.rows][rows], once)]
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(whole[first]), *map(pa.array, sums)],
                                                 ["term", "word", "toxic", "n"])

    found = (own.select("toxic", "counted", "text").mapInArrow(count, "term long, word boolean, toxic long, n long")
             .groupBy("term").agg(F.max("word").alias("word"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .where(F.col("word") | (F.col("toxic") >= LEAST)).toArrow())
    terms, word, with_toxic, n = (found[c].to_numpy() for c in ("term", "word", "toxic", "n"))
    share = n / (toxic + clean)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    by = np.divide(with_toxic / toxic - (n - with_toxic) / clean, error, out=np.zeros(len(n)), where=error > 0)
    kept = word | (by >= STANDS_OUT)
    terms, by = terms[kept].view(np.uint64), by[kept]
    order = np.argsort(terms)
    return terms[order], by[order]


def _document_frequency(docs: DataFrame, known: Broadcast) -> tuple[np.ndarray, int]:
    def count(batches):
        terms = known.value
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for _, places, _ in _vectors(batch.column(1), terms):
                seen += np.bincount(places, minlength=len(seen))
            seen[-1] += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["place", "n"])

    found = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(known.value) + 1, np.int64)
    seen[found["place"].to_numpy()] = found["n"].to_numpy()
    return seen[:-1], int(seen[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id long, text string) from 0 to 1: higher is likelier toxic.

    ``labels`` has doc_id and toxic (0 or 1) of the examples to learn from. Returns for each
    row doc_id, score, predicted (1 if score >= threshold), evidence (doc_ids of the nearest
    examples). Only the text makes a score. A null, empty or wordless text, and one that has no word
    in common with any example, gets the share of toxic examples among those without words; without examples of both kinds every score is 0. Rows without a doc_id and repeated rows
    are scored too; labels that are null or whose doc_id is missing are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    examples = staged(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text"),
                      work_dir(docs.sparkSession, "toxicity"), "examples")
    terms, by = _learn_terms(examples)
    known = docs.sparkSession.sparkContext.broadcast(terms)
    frequency, total = _document_frequency(docs, known)
    importance = ((np.log((1 + total) / (1 + frequency)) + 1) * (1 + np.maximum(by, 0) ** 2)).astype(np.float32)

    def represent(batches):
        for batch in batches:
            row = 0
            for cuts, places, counts in _vectors(batch.column(2), known.value):
                part = batch.slice(row, len(cuts) - 1)
                row += len(part)
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32())) for x in (places, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], ["doc_id", "toxic", "places", "counts"])

    # The words of at most most_examples texts.
    rows = examples.mapInArrow(represent, "doc_id long, toxic int, places array<int>, counts array<int>").toArrow().combine_chunks()
    labels = rows["toxic"].to_numpy()
    prior = float(labels.mean()) if len(labels) else 0.0
    sizes = pc.list_value_length(rows["places"]).to_numpy()
    silent = labels[sizes == 0]
    base = (silent.sum() + prior) / (len(silent) + 1) if len(terms) else prior
    places, counts = (pc.list_flatten(rows[c]).to_numpy() for c in ("places", "counts"))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    weights = (1 + np.log(counts)) * importance[places]
    weights /= np.sqrt(np.bincount(owner, weights ** 2, len(sizes)))[owner]
    # Examples with the same weightiest term share a block.
    leading = np.full(len(sizes), -1)
    by_weight = np.argsort(weights, kind="stable")
    leading[owner[by_weight]] = places[by_weight]
    order = np.lexsort((rows["doc_id"].to_numpy(), leading))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    index = BlockMaxIndex(rank[owner], places, weights, len(terms))
    shared = docs.sparkSession.sparkContext.broadcast((importance, index, rows["doc_id"].to_numpy()[order], labels[order]))

    def score(batches):
        terms, (importance, index, ids, toxic) = known.value, shared.value
        for batch in batches:
            scores, evidence = [], []
            for cuts, places, counts in _vectors(batch.column(1), terms):
                for low, high in zip(cuts[:-1], cuts[1:]):
                    near, votes = np.zeros(0, np.int64), np.zeros(0)
                    if high > low:
                        own = places[low:high]
                        near, votes = index.nearest(own, _weigh(own, counts[low:high], importance), NEIGHBOURS)
                    votes = votes ** 2
                    weight = 0.25 if len(near) else 1.0
                    scores.append(float((votes @ toxic[near] + weight * base) / (votes.sum() + weight)))
                    evidence.append(ids[near].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(x >= threshold) for x in scores], pa.int32()),
                 pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])

    return docs.mapInArrow(score, "doc_id long, score double, predicted int, evidence array<long>")
