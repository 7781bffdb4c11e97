"""Removal of word windows that repeat anywhere in a corpus.

Every window of fixed length has a Rabin-Karp hash; Spark counts equal hashes, and every
window but the first occurrence is marked; overlapping marks merge into maximal removed
intervals.

Most windows are unique, and most of these are ruled out before they are shuffled: equal
windows hold equal short shingles, so also the same smallest shingle hash. Only a few of
these are counted, and the repeated ones are kept in a bitmap of bounded size. A full
bitmap lets more windows through to the exact count; it never loses one.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.words import Words, split_words, windows

#: Words of the short shingles.
SHINGLE = 5
#: Bits of the bitmap (a power of two): 32 MB.
BITMAP_BITS = 1 << 28


def _smallest_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, hash and smallest shingle of every window, and shingles that recur within a window's reach."""
    rows, within, hashes = windows(words, length)
    size = min(SHINGLE, length)
    shingle_rows, shingle_within, shingles = windows(words, size)
    reach = length - size + 1
    smallest, width = shingles.copy(), 1
    while width < reach:
        step = min(width, reach - width)
        smallest[: len(smallest) - step] = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        width += step
    again = np.zeros(len(shingles), bool)
    for step in range(1, min(reach, len(shingles) - 1) + 1):
        again[step:] |= shingles[step:] == shingles[:-step]
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    own = smallest[(np.cumsum(counts) - counts)[rows] + within] if len(rows) else smallest[:0]
    return rows, within, hashes, own, np.unique(shingles[again])


def _repeated_shingles(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """Bitmap of the smallest shingles that more than one window position has."""
    def count(batches):
        for batch in batches:
            for words in split_words(batch.column(1)):
                rows, _, _, smallest, again = _smallest_shingles(words, length)
                change = np.ones(len(rows), bool)
                change[1:] = (rows[1:] != rows[:-1]) | (smallest[1:] != smallest[:-1])
                found = smallest[change]
                times = 1 + np.isin(found, again)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())],
                                                 ["shingle", "times"])

    repeated = (docs.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
                .where("times > 1"))
    place = F.col("shingle").bitwiseAND(F.lit(bits - 1))
    cells = (repeated.select(F.shiftright(place, 6).alias("cell"),
                             F.expr(f"shiftleft(1L, cast(shingle & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bit")).toArrow())  # at most bits / 64 rows
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bit"].to_numpy()
    return bitmap.view(np.uint64)


def _candidates(docs: DataFrame, length: int, bitmap: np.ndarray) -> DataFrame:
    """(window, doc_id, start, again) of windows that may repeat; ``again``: not the first within its document."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def emit(batches):
        bitmap = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(1)):
                rows, within, hashes, smallest, _ = _smallest_shingles(words, length)
                place = smallest & np.uint64(len(bitmap) * 64 - 1)
                keep = (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                rows, within, hashes = rows[keep], within[keep], hashes[keep]
                again = np.ones(len(rows), bool)
                again[np.unique(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[words.rows][rows], pa.int64()),
                     pa.array(within, pa.int32()), pa.array(again)], ["window", "doc_id", "start", "again"])

    return docs.mapInArrow(emit, "window long, doc_id long, start int, again boolean")


def remove_repeats(docs: DataFrame, length: int = 20, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Remove every word of ``docs`` (doc_id long, text string) that a repeated window covers.

    Words are runs without ASCII white space. A window repeats if the same ``length`` words
    also start in a document with a smaller doc_id or earlier in the same one; windows are
    judged on the input. Returns for each row doc_id, kept (remaining words joined by one
    space), n_words, n_removed, kept_sha256.

    A null, empty or shorter text keeps all its words. A row without a doc_id has no place
    in the order: it keeps its words and removes none. Rows that repeat a doc_id count as
    one document that is delivered again: none removes the other's words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null and text is not null")
    rows = _candidates(known, length, _repeated_shingles(known, length, bitmap_bits))
    first = (rows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("times"))
             .where("times > 1"))
    repeats = (rows.join(first, "window").where("again or doc_id > first_id")
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                for text, starts in zip(part.column(1).to_pylist(), part.column(2)):
                    words = (text or "").encode().split()
                    kept = words
                    if starts.is_valid and len(starts):
                        starts = starts.values.to_numpy()
                        starts = starts[starts + length <= len(words)]
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + length, -1)
                        kept = list(compress(words, np.cumsum(edges[:-1]) == 0))
                    joined = b" ".join(kept)
                    out.append((joined.decode(), len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest()))
                columns = zip([pa.string(), pa.int64(), pa.int64(), pa.string()], zip(*out))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, t) for t, x in columns)],
                                                 ["doc_id", "kept", "n_words", "n_removed", "kept_sha256"])

    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        cut, "doc_id long, kept string, n_words long, n_removed long, kept_sha256 string")
