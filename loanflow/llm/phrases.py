"""Collocations: phrases whose words stand together more often than their frequencies explain.

Phrases grow word by word from the left. What grows out of a phrase can't score more than a
bound that follows from the phrase's own count and that of its first word, and likewise what
ends in it by its last word. So only the phrases with the best bounds are grown, down to a
floor for each language. When enough phrases above the floor survive, every phrase that could
outrank or equal them is known; languages where too few do go on with a lower floor.

A word is a 64-bit hash of its language and text, a phrase the bytes of its words' hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.bitmaps import bitmap, contains
from loanflow.llm.words import BYTE_MULTIPLIER, BYTE_VALUES, WORD_MULTIPLIER, mix, span_hashes, split_words, text_buffers
from loanflow.operators.components import staged
from loanflow.session import work_dir

#: Characters that end a piece of text; no phrase runs over them. Words also end at space and tab.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: The score of a phrase whose parts never stand apart.
FULL_SCORE = 1_000_000
#: Scores are grouped in steps of this size to choose a floor.
STEP = 1_000
#: Bits of the bitmaps that choose the phrases to count: 8 MB each.
BITS = 1 << 26
#: Phrases in a batch that goes back to Spark.
_SENT = 1 << 20

_ENDS = np.zeros(256, np.int64)
_ENDS[list(PIECE_ENDS)] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slabs(batches):
    """Of each run of texts: its words, their rows, their ids, and whether each goes on into the next."""
    for batch in batches:
        offsets, data = text_buffers(batch.column(0))
        # Mixed once more, as a word may be the name of a language: "de" in es is not "es" in de.
        languages = mix(~span_hashes(BYTE_VALUES[data], offsets[:-1], offsets[1:], BYTE_MULTIPLIER))
        for words in split_words(batch.column(1), PIECE_ENDS + b" \t", lower=True):
            rows = np.repeat(np.arange(words.rows.start, words.rows.stop), np.diff(words.first))
            ids = mix(words.hashes ^ languages[rows])
            piece = np.cumsum(_ENDS[words.data])[words.starts]
            yield batch, words, rows, ids, (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])


def _hashes(ids: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``length`` words from each place, or from the places ``at``."""
    at = np.arange(len(ids) - length + 1) if at is None else at
    found = np.zeros(len(at), np.uint64)
    for k in range(length):
        found = found * np.uint64(WORD_MULTIPLIER) + ids[at + k]
    return mix(found)


def _count_words(texts: DataFrame) -> DataFrame:
    """(phrase, lang, text, a) of every word, and per language a row without a phrase for all its words."""
    def count(batches):
        for batch, words, rows, ids, _ in _slabs(batches):
            if not len(ids):
                continue
            _, first, times = np.unique(ids, return_index=True, return_counts=True)
            sizes = (words.stops - words.starts)[first]
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            letters = _LOWER[words.data[np.arange(ends[-1]) + np.repeat(words.starts[first] - ends[:-1], sizes)]]
            yield pa.RecordBatch.from_arrays(
                [_binary(ids[first], 1), batch.column(0).take(pa.array(rows[first])),
                 pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(letters)), pa.array(times)],
                ["phrase", "lang", "text", "a"])
            own, times = np.unique(rows, return_counts=True)
            nothing = pa.nulls(len(own))
            yield pa.RecordBatch.from_arrays([nothing.cast(pa.binary()), batch.column(0).take(pa.array(own)),
                                              nothing.cast(pa.string()), pa.array(times)], ["phrase", "lang", "text", "a"])

    return (texts.mapInArrow(count, "phrase binary, lang string, text string, a long")
            .groupBy("phrase", "lang", "text").agg(F.sum("a").alias("a")))


def _binary(ids: np.ndarray, length: int) -> pa.Array:
    """Phrases of ``length`` words from their ids, one after the other."""
    count = ids.size // length
    ends = np.arange(count + 1, dtype=np.int32) * (8 * length)
    return pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids))])


def _bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    def give(batches):
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            found = _hashes(ids, length, np.arange(0, len(ids), length))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return bitmap(phrases.select("phrase").mapInArrow(give, "hash long"), BITS)


def _count_phrases(texts: DataFrame, length: int, solid: tuple[int, np.ndarray],
                   begins: np.ndarray | None = None, ends: np.ndarray | None = None) -> DataFrame:
    """(phrase, a) of phrases made of ``solid`` (size, bitmap) shorter ones, which begin or end in a chosen one."""
    shared = texts.sparkSession.sparkContext.broadcast((solid, begins, ends))

    def count(batches):
        (size, solid), begins, ends = shared.value
        for _, _, _, ids, goes_on in _slabs(batches):
            if len(ids) < length:
                continue
            sound, fits = contains(solid, _hashes(ids, size)), np.ones(len(ids) - length + 1, bool)
            for k in range(length - 1):
                fits &= goes_on[k: k + len(fits)]
            for k in range(length - size + 1):
                fits &= sound[k: k + len(fits)]
            at = np.flatnonzero(fits)
            if begins is not None:
                at = at[contains(begins, _hashes(ids, length - 1, at)) | contains(ends, _hashes(ids, length - 1, at + 1))]
            _, first, times = np.unique(_hashes(ids, length, at), return_index=True, return_counts=True)
            for low in range(0, len(first), _SENT):
                own = at[first[low: low + _SENT]]
                yield pa.RecordBatch.from_arrays([_binary(np.stack([ids[own + k] for k in range(length)], 1), length),
                                                  pa.array(times[low: low + _SENT])], ["phrase", "a"])

    return texts.mapInArrow(count, "phrase binary, a long").groupBy("phrase").agg(F.sum("a").alias("a"))


def _score(together: str, left: str, right: str) -> Column:
    """floor(2 * FULL_SCORE * together / (left + right)), exact for any counts."""
    return F.expr(f"cast({2 * FULL_SCORE} * cast({together} as decimal(20,0)) as decimal(38,0))"
                  f" div cast(cast({left} as decimal(20,0)) + {right} as decimal(38,0))")


def _scored(counted: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Counted phrases with their language, the counts of their beginnings and ends, and their score.

    ``score`` is that of the lowest-scoring cut, l and r the counts of its two parts; null if
    the count of a part is unknown. ``onward`` and ``backward`` bound the scores of longer
    phrases that begin or end in the phrase.
    """
    cut = 8 * (length - 1)
    part = lambda side: shorter.select(F.col("phrase").alias(f"{side}_part"), F.col("lang").alias(f"{side}_lang"),
                                       F.col("a").alias(f"{side}_a"), F.col("heads" if side == "left" else "tails").alias(side))
    rows = (counted.withColumns({"left_part": F.expr(f"substring(phrase, 1, {cut})"), "right_part": F.expr("substring(phrase, 9)")})
            .join(part("left"), "left_part", "left").join(part("right"), "right_part", "left")
            .select("phrase", "a", F.coalesce("left_lang", "right_lang").alias("lang"),
                    F.concat("left", F.array("left_a")).alias("heads"), F.concat(F.array("right_a"), "right").alias("tails")))
    cuts = [F.struct(_score("a", f"heads[{k}]", f"tails[{k}]").alias("score"), F.lit(k).alias("k"),
                     F.col("heads")[k].alias("l"), F.col("tails")[k].alias("r")) for k in range(length - 1)]
    best = F.when(F.col("heads").isNotNull() & F.col("tails").isNotNull(), F.array_min(F.array(*cuts)) if length > 2 else cuts[0])
    return rows.withColumn("best", best).select(
        "phrase", "lang", "a", "heads", "tails", "best.score", "best.l", "best.r", _score("a", "heads[0]", "a").alias("onward"),
        _score("a", f"tails[{length - 2}]", "a").alias("backward"))


def _floors(pairs: DataFrame, rank: int) -> DataFrame:
    """Per language a score that about ``rank`` pairs reach; 0 if there are fewer."""
    steps = pairs.groupBy("lang", (F.floor(F.col("score") / STEP) * STEP).alias("step")).count()
    so_far = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("step")))  # at most FULL_SCORE / STEP rows each
    return (steps.withColumn("so_far", so_far).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("so_far") >= rank, F.col("step"))), F.lit(0)).alias("floor")))


def _survivors(phrases: DataFrame, longer: DataFrame | None, length: int, covered: int) -> DataFrame:
    """Phrases from their floor on that no longer phrase covers; one more word is enough to look at."""
    found = phrases.where("score >= floor").select("phrase", "lang", "a", "l", "r", "score")
    if longer is None:
        return found
    parts = F.array(F.expr(f"substring(phrase, 1, {8 * length})"), F.expr("substring(phrase, 9)"))
    most = longer.select(F.explode(parts).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    return (found.join(most, "phrase", "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer"))


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank, chosen in shares so that no task ranks them all."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares)).alias("share")
    ranked = phrases.select("*", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    return (ranked.where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top))


def mine_phrases(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``docs`` (lang string, text string).

    A-Z are lowered. Words end at space and tab, and no phrase runs over one of PIECE_ENDS.
    A phrase counts from ``least`` occurrences on. Cut in two, it scores 2,000,000 times its
    count over the sum of its parts' counts, rounded down, at the cut where that is least. It
    is left out if its words stand in a longer phrase with at least ``covered`` per cent of its
    occurrences. Returns lang, rank (by score, count and text), phrase, a (its count), l and r
    (those of the parts), n (all words of the language) and score.

    A null language is ``und``; null and empty texts have no words. Repeated rows count each
    time. Languages without such phrases have no rows. Very long texts are read whole.
    """
    folder = work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = staged(_count_words(texts).where(f"a >= {least} or phrase is null"), folder, "words")
    single = words.where("phrase is not null")
    no_parts = F.array().cast("array<long>")
    solid = (1, _bitmap(single, 1))
    pairs = staged(_scored(_count_phrases(texts, 2, solid).where(f"a >= {least}"),
                           single.select("phrase", "lang", "a", no_parts.alias("heads"), no_parts.alias("tails")), 2), folder, "pairs")
    solid, found, rank, unsettled = (2, _bitmap(pairs, 2)), [], 2 * top, pairs
    while True:
        place = f"floor-{len(found)}"
        floors = staged(_floors(unsettled, rank), folder, place)
        own, levels = texts.join(floors, "lang", "left_semi"), [unsettled.join(floors, "lang")]
        for length in range(3, longest + 1):
            begins, ends = (_bitmap(levels[-1].where(f"{bound} >= floor"), length - 1) for bound in ("onward", "backward"))
            counted = _count_phrases(own, length, solid, begins, ends).where(f"a >= {least}")
            levels.append(staged(_scored(counted, levels[-1], length).join(floors, "lang"), folder, f"{place}-words-{length}"))
        kept = None
        for level, longer, length in zip(levels, [*levels[1:], None], range(2, longest + 1)):
            part = _survivors(level, longer, length, covered)
            kept = kept.unionByName(part) if kept else part
        kept = staged(kept, folder, f"{place}-kept")
        enough = kept.groupBy("lang").count().where(F.col("count") >= top).select("lang")
        settled = staged(floors.where("floor = 0").select("lang").union(enough).distinct(), folder, f"{place}-settled")
        found.append(kept.join(settled, "lang", "left_semi"))
        unsettled = unsettled.join(floors.join(settled, "lang", "left_anti"), "lang", "left_semi")
        if unsettled.isEmpty():
            break
        rank *= 4
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    places = F.expr("transform(sequence(0, length(phrase) div 8 - 1), i -> struct(i as place, substring(phrase, 8 * i + 1, 8) as word))")
    spelled = (phrases.select("phrase", F.explode(places).alias("at")).select("phrase", "at.*")
               .join(single.select(F.col("phrase").alias("word"), "text"), "word")
               .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("words"))
               .select("phrase", F.concat_ws(" ", "words.text").alias("spelled")))
    named = phrases.join(spelled, "phrase").drop("phrase").withColumnRenamed("spelled", "phrase")
    total = words.where("phrase is null").select("lang", F.col("a").alias("n"))
    return _first(named, top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
