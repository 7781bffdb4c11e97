"""Packing of token sequences by minimum bin slack.

Sequences are filled one after the other: the longest piece left goes in first, then a
subset-sum dynamic program over all lengths that are still available, held in one bitset,
finds the fullest combination for the room that remains, and these pieces are removed.

Only how many pieces there are of each length matters for this, at most ``capacity``
numbers whatever the size of the corpus. The same combination is repeated while its
pieces last, so the plan stays small too; Spark then gives every piece its place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.llm.token_ids import encoder
from loanflow.operators.components import staged
from loanflow.session import work_dir


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths (with repeats, within ``counts``) whose sum comes as near to ``room`` as possible."""
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken.append(length)
            total -= length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first piece of that length, how many, first sequence, offset).

    Piece number first + i of that length goes to sequence first_sequence + i at the offset.
    """
    left, used, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            chosen = [longest, *fullest(left, capacity - longest)]
            left[longest] += 1
            times = min(left[x] // chosen.count(x) for x in set(chosen))
            offset = 0
            for length in chosen:
                places.append((length, used[length], times, sequence, offset))
                used[length] += times
                left[length] -= times
                offset += length
            sequence += times
    return places


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    def cut(batches):
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(first, 1000), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start: start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), seen[length]))
                        seen[length] += 1
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
                columns.append(pa.array([TaskContext.get().partitionId()] * len(rows), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long, nth long, part long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id long, text string) into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and ``end_id``; a null or empty text is just
    that id. Only longer documents are cut, at every ``capacity`` tokens. Rows without a
    doc_id and rows that repeat one are packed like any other. Returns a row for each
    piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = staged(_pieces(docs, tokenizer, capacity, end_id), work_dir(docs.sparkSession, "packing"), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    places = np.array(plan_sequences(totals, capacity), np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches):
        bounds = {x: (a, b) for x in totals for a, b in [np.searchsorted(places[:, 0], [x, x + 1])]}
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own, (low, high) = lengths == length, bounds[length]
                row[own] = low + np.searchsorted(places[low:high, 1], ranks[own], "right") - 1
            found = places[row]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array(found[:, 3] + ranks - found[:, 1]), pa.array(found[:, 4])],
                [*names, "sequence_id", "offset"])

    return (pieces.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(place, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumn("piece", F.col("piece").cast("int")))
