"""Removal of byte strings that occur twice anywhere in a corpus, by suffix sorting.

Every string of fixed length has an anchor: the place in it whose next bytes have the
smallest hash. Equal strings have equal anchors at equal places, so a corpus is compared
anchor by anchor instead of byte by byte. Neighbouring strings with one anchor form a span.

Anchors that occur once are left out. A span whose bytes are equal to an earlier one's is
repeated as a whole. Of the others, those with equal anchors are brought together, and the
bytes behind and before the anchor are sorted as suffixes: two strings are equal if their
spans agree far enough to both sides.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.bitmaps import bitmap, contains
from loanflow.llm.suffix_sort import Suffixes
from loanflow.llm.words import BYTE_MULTIPLIER, BYTE_VALUES, SLAB_BYTES, mix, span_hashes, text_buffers
from loanflow.operators.components import staged
from loanflow.session import work_dir

#: Spans sorted together, at least; groups with equal anchors stay whole.
BLOCK = 20_000
#: Spans of one anchor from which on their strings are compared one by one, spread over all tasks.
CROWD = 100_000

_PLACE = np.uint64((1 << 24) - 1)
_KEY = ["doc_id", "copy"]


def _spans(batches, length: int):
    """Of each run of text bytes: batch, bytes, and per span its row, place in the row, place in the bytes, strings, anchor and its hash.

    A run holds the strings that start in it, whatever the length of the texts.
    """
    size = min(40, (length + 1) // 2)
    reach = length - size + 1
    for batch in batches:
        offsets, data = text_buffers(batch.column(2))
        step = SLAB_BYTES - length
        for low in range(int(offsets[0]), int(offsets[-1]) - length + 1, step):
            own = data[low: min(low + step + length - 1, int(offsets[-1]))]
            count = len(own) - length + 1
            values, at = BYTE_VALUES[own], np.arange(len(own) - size + 1)
            grams = span_hashes(values, at, at + size, BYTE_MULTIPLIER)
            least, width = grams & ~_PLACE | at.astype(np.uint64), 1
            while width < reach:
                more = min(width, reach - width)
                least[: len(least) - more] = np.minimum(least[: len(least) - more], least[more:])
                width += more
            least = least[:count]
            ends = offsets[np.searchsorted(offsets, low, "right"): np.searchsorted(offsets, low + len(own), "left")] - low
            edges = np.zeros(count + 1, np.int32)  # strings that run over the end of a row
            np.add.at(edges, np.clip(ends - length + 1, 0, count), 1)
            np.add.at(edges, np.minimum(ends, count), -1)
            inside = np.cumsum(edges[:-1]) == 0
            change = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
            begin = np.flatnonzero(change)
            strings = np.diff(np.append(begin, count))
            begin, strings = begin[inside[begin]], strings[inside[begin]]
            anchor = (least[begin] & _PLACE).astype(np.int64)
            rows = np.searchsorted(offsets, begin + low, "right") - 1
            yield batch, own, rows, begin + low - offsets[rows], begin, strings, anchor, grams[anchor]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _places(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix(mix(doc_ids.astype(np.int64).view(np.uint64)) + starts.astype(np.uint64))


def _repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    def count(batches):
        for _, _, _, _, _, _, _, grams in _spans(batches, length):
            found, times = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(found), pa.array(times)], ["gram", "times"])

    return bitmap(docs.mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
                  .where("times > 1").select("gram"))


def _shared_spans(docs: DataFrame, length: int, anchors: np.ndarray) -> DataFrame:
    """Spans whose anchor may occur elsewhere; ``bytes`` is a hash of the bytes of all their strings."""
    shared = docs.sparkSession.sparkContext.broadcast(anchors)

    def find(batches):
        for batch, own, rows, starts, begin, strings, _, grams in _spans(batches, length):
            keep = contains(shared.value, grams)
            rows, begin, strings = rows[keep], begin[keep], strings[keep]
            bytes_ = span_hashes(BYTE_VALUES[own], begin, begin + strings - 1 + length, BYTE_MULTIPLIER)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(starts[keep]),
                 pa.array(strings.astype(np.int32)), _signed(grams[keep]), _signed(bytes_)],
                [*_KEY, "start", "strings", "gram", "bytes"])

    return docs.mapInArrow(find, "doc_id long, copy int, start long, strings int, gram long, bytes long")


def _fetch(docs: DataFrame, length: int, wanted: np.ndarray, crowded: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The bytes of the ``wanted`` spans, and for those with a ``crowded`` anchor a hash of each of their strings."""
    shared = docs.sparkSession.sparkContext.broadcast((wanted, crowded))

    def chosen(batches, crowd: bool):
        wanted, crowded = shared.value
        for batch, own, rows, starts, begin, strings, anchor, grams in _spans(batches, length):
            keep = contains(wanted, _places(batch.column(0).to_numpy()[rows], starts)) & (contains(crowded, grams) == crowd)
            yield batch, own, *(x[keep] for x in (rows, starts, begin, strings, anchor, grams))

    def whole(batches):
        for batch, own, rows, starts, begin, strings, anchor, grams in chosen(batches, False):
            text = own.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(starts),
                 pa.array(strings.astype(np.int32)), _signed(grams), pa.array((anchor - begin).astype(np.int32)),
                 pa.array([text[a:b] for a, b in zip(begin, begin + strings - 1 + length)], pa.binary())],
                [*_KEY, "start", "strings", "gram", "anchor", "text"])

    def single(batches):
        for batch, own, rows, starts, begin, strings, _, _ in chosen(batches, True):
            within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            rows, at = np.repeat(rows, strings), np.repeat(begin, strings) + within
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(np.repeat(starts, strings) + within), _signed(span_hashes(BYTE_VALUES[own], at, at + length, BYTE_MULTIPLIER))],
                [*_KEY, "start", "string"])

    return (docs.mapInArrow(whole, "doc_id long, copy int, start long, strings int, gram long, anchor int, text binary"),
            docs.mapInArrow(single, "doc_id long, copy int, start long, string long"))


def repeated_strings(table: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of strings in the spans of ``table`` (sorted by gram) that an earlier span holds too: doc_id, copy, start, strings."""
    doc_id, copy, start, strings, gram, anchor = (table[x].to_numpy() for x in (*_KEY, "start", "strings", "gram", "anchor"))
    text = table["text"].combine_chunks()
    _, ends, data = text.buffers()
    ends = np.frombuffer(ends, np.int32)[text.offset: text.offset + len(text) + 1].astype(np.int64)
    data, ends = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]
    count, middle = len(gram), ends[:-1] + anchor
    sides = [Suffixes(data, middle, ends[1:] - middle), Suffixes(data[::-1], len(data) - middle, anchor.astype(np.int64))]
    (behind, behind_common), (before, before_common) = (x.sort(gram) for x in sides)
    places = np.stack([doc_id, copy, start + anchor])
    age, rank = np.lexsort(places[::-1]), np.zeros(count, np.int64)
    rank[age[1:]] = np.cumsum((places[:, age[1:]] != places[:, age[:-1]]).any(0))  # a place that is delivered again is the same
    last = anchor - strings + 1  # of each span the bytes before the anchor in its last string; ``anchor`` are those of its first
    found = np.zeros((count, int(anchor.max(initial=0)) + 1), bool)
    classes = np.zeros((2, count), np.int64)
    for j in range(found.shape[1]):
        classes[0, behind], classes[1, before] = np.cumsum(behind_common < length - j), np.cumsum(before_common < j)
        own = age[(last[age] <= j) & (j <= anchor[age])]
        _, first, equal = np.unique(classes[0, own] * (count + 1) + classes[1, own], return_index=True, return_inverse=True)
        found[own[rank[own] > rank[own[first]][equal]], j] = True
    found = found[:, ::-1]  # strings in the order of the text
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    place = start[row] + anchor[row] - (found.shape[1] - 1 - begin)
    return pa.RecordBatch.from_arrays([pa.array(doc_id[row]), pa.array(copy[row]), pa.array(place), pa.array((stop - begin).astype(np.int32))],
                                      [*_KEY, "start", "strings"])


def _compare(spans: DataFrame, length: int) -> DataFrame:
    def sort(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                table = pa.Table.from_batches(held).combine_chunks()
                gram = table["gram"].to_numpy()
                cut = int(np.searchsorted(gram, gram[-1]))  # the last group may go on
                if cut >= BLOCK // 2:
                    yield repeated_strings(table.slice(0, cut), length)
                    held, rows = table.slice(cut).to_batches(), rows - cut
        if rows:
            yield repeated_strings(pa.Table.from_batches(held).combine_chunks(), length)

    parts = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (spans.repartition(parts, "gram").sortWithinPartitions("gram")
            .mapInArrow(sort, "doc_id long, copy int, start long, strings int"))


def remove_repeated_bytes(docs: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id long, text string) that a repeated string covers.

    Texts are UTF-8 bytes. A string repeats if the same ``length`` bytes also start in a
    document with a smaller doc_id or earlier in the same one; strings are judged on the input.
    Returns for each row doc_id, kept (the remaining bytes, which may cut a character),
    removed (start and stop of each maximal run), n_bytes, n_removed, n_spans, kept_sha256.

    A null, empty or shorter text keeps all its bytes. A row without a doc_id has no place in
    the order: it keeps its bytes and removes none. Equal rows are one document that is
    delivered again: none removes the other's bytes. Rows with one doc_id and different texts
    are documents that follow each other in an order of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("copy"), F.col("text").cast("string").alias("text"))
    known = docs.where(f"doc_id is not null and octet_length(text) >= {length}")
    folder, place = work_dir(docs.sparkSession, "byte-repeats"), F.struct(*_KEY, "start")
    spans = staged(_shared_spans(known, length, _repeated_anchors(known, length)), folder, "spans")
    firsts = staged(spans.groupBy("bytes").agg(F.min(place).alias("first"), F.min("gram").alias("gram"), F.count(F.lit(1)).alias("times")),
                    folder, "firsts")
    whole = (spans.join(firsts.where("times > 1").select("bytes", "first"), "bytes").where(place > F.col("first"))
             .select(*_KEY, "start", "strings"))
    sizes = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1")

    def located(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_signed(_places(batch.column(0).to_numpy(), batch.column(1).to_numpy()))], ["hash"])

    wanted = bitmap(firsts.join(sizes, "gram").select("first.doc_id", "first.start").mapInArrow(located, "hash long"))
    crowded = sizes.where(F.col("spans") > crowd).select("gram")
    any_crowd = not crowded.isEmpty()
    texts, single = _fetch(known, length, wanted, bitmap(crowded) if any_crowd else np.zeros(1, np.uint64))
    repeats = whole.unionByName(_compare(texts, length))
    if any_crowd:
        single = staged(single, folder, "strings")
        first = single.groupBy("string").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
        repeats = repeats.unionByName(single.join(first, "string").where(place > F.col("first"))
                                      .select(*_KEY, "start", F.lit(1).alias("strings")))
    runs = repeats.groupBy(*_KEY).agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings"))

    def cut(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                yield _without(batch.slice(low, 500), length)

    return (docs.join(runs, _KEY, "left").select("doc_id", "text", "starts", "strings")
            .mapInArrow(cut, "doc_id long, kept binary, removed array<struct<start: long, stop: long>>, n_bytes long,"
                             " n_removed long, n_spans long, kept_sha256 string"))


def _without(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    out = []
    for text, starts, strings in zip(batch.column(1), batch.column(2), batch.column(3)):
        data, removed = memoryview(text.as_buffer()) if text.is_valid else memoryview(b""), []
        kept = data
        if starts.is_valid:
            starts, strings = starts.values.to_numpy(), strings.values.to_numpy()
            order = np.argsort(starts)
            starts, stops = starts[order], np.maximum.accumulate((starts + strings - 1 + length)[order])
            new = np.append(True, starts[1:] > stops[:-1])
            removed = list(zip(starts[new].tolist(), stops[np.append(new[1:], True)].tolist()))
            edges = [0, *(x for span in removed for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        out.append((bytes(kept), [{"start": a, "stop": b} for a, b in removed], len(data), len(data) - len(kept), len(removed),
                    hashlib.sha256(kept).hexdigest()))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    kinds = [pa.binary(), spans, pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(x), t) for t, x in zip(kinds, zip(*out)))],
                                      ["doc_id", "kept", "removed", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
