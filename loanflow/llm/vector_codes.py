"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are learned by Lloyd's rounds in whole numbers, so every run and every
partitioning gives the same codes. Each task keeps its parts in a tree of boxes and the
entries in another. Bounds on the distance between two boxes rule entries out for whole
boxes of parts; where one entry remains, the box is assigned at once with its stored sum.
Only boxes that stay undecided down to a leaf compare single parts with single entries.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of a whole number in a component of 1.
SCALE = 1024
#: Parts in a leaf of their tree.
LEAF = 64
#: Sums travel in digits of this many bits, so they never overflow.
DIGIT = 40
#: Larger errors are returned as this.
MOST = 2 ** 63 - 1


class Box(NamedTuple):
    """Rows of a matrix within the corners low and high, their sum, and the two boxes inside."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    halves: tuple


def box_tree(points: np.ndarray, rows: np.ndarray, leaf: int) -> Box:
    """Boxes halved across their widest side down to ``leaf`` rows or equal ones."""
    own = points[rows]
    low, high = own.min(0), own.max(0)
    wide, halves = high - low, ()
    if len(rows) > leaf and wide.max() > 0:
        order, middle = np.argsort(own[:, wide.argmax()], kind="stable"), len(rows) // 2
        halves = tuple(box_tree(points, rows[x], leaf) for x in (order[:middle], order[middle:]))
    return Box(rows, low, high, own.sum(0), halves)


class Entries:
    """A codebook and the corners and halves of the boxes over it, by number; box 0 holds all entries."""

    def __init__(self, entries: np.ndarray):
        self.values, self.squares = entries, (entries * entries).sum(1)
        boxes, waiting = [box_tree(entries, np.arange(len(entries)), 1)], [0]
        self.halves = np.full((2 * len(entries), 2), -1)
        for at in waiting:
            for side, half in enumerate(boxes[at].halves):
                self.halves[at, side] = len(boxes)
                waiting.append(len(boxes))
                boxes.append(half)
        self.low, self.high = np.stack([x.low for x in boxes]), np.stack([x.high for x in boxes])
        self.rows = [np.sort(x.rows) for x in boxes]


def assign(parts: np.ndarray, entries: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each part (of equally near ones the first), and the sum and number of each entry's parts."""
    codes = np.zeros(len(parts), np.int64)
    sums, counts = np.zeros_like(entries.values), np.zeros(len(entries.values), np.int64)
    waiting = [(box_tree(parts, np.arange(len(parts)), LEAF), np.zeros(1, np.int64))] if len(parts) else []
    while waiting:
        box, near = waiting.pop()
        while True:
            low, high = entries.low[near], entries.high[near]
            gap = np.maximum(np.maximum(low - box.high, box.low - high), 0)
            reach = np.maximum(high - box.low, box.high - low)
            near = near[(gap * gap).sum(1) <= (reach * reach).sum(1).min()]
            inner = entries.halves[near]
            closed = inner[:, 0] < 0
            if closed.all() or (box.halves and len(near) > 8):
                break
            near = np.concatenate([near[closed], inner[~closed].ravel()])
        if len(near) == 1 and closed.all():
            entry = entries.rows[near[0]][0]
            codes[box.rows] = entry
            sums[entry] += box.total
            counts[entry] += len(box.rows)
        elif box.halves:
            waiting += [(half, near) for half in box.halves]
        else:
            rows = np.sort(np.concatenate([entries.rows[x] for x in near]))
            own = parts[box.rows]
            found = rows[(entries.squares[rows] - 2 * (own @ entries.values[rows].T)).argmin(1)]
            codes[box.rows] = found
            np.add.at(sums, found, own)
            np.add.at(counts, found, 1)
    return codes, sums, counts


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """floor(SCALE * value), as doubles where sums of squared differences stay exact in them, else as Python's integers."""
    most = np.abs(values).max(initial=0) * SCALE + 1
    if values.shape[-1] * 4 * most * most < 2 ** 53:
        return np.floor(values * SCALE)
    exact = [int(x) * SCALE if abs(x) >= 2 ** 53 else int(np.floor(x * SCALE)) for x in values.ravel().tolist()]
    return np.array(exact, object).reshape(values.shape)


def _digits(sums: np.ndarray) -> list[np.ndarray]:
    """Integers as digits of DIGIT bits, the lowest first; the last one carries the sign."""
    found, sums = [], np.array([int(x) for x in sums], object)
    while any(abs(x) >> DIGIT for x in sums):
        found.append(sums & ((1 << DIGIT) - 1))
        sums = sums >> DIGIT
    return [x.astype(np.int64) for x in [*found, sums]]


class Codebooks:
    """One codebook of integers for each part of a vector; ``cuts`` are the places between the parts."""

    def __init__(self, entries: list[np.ndarray], cuts: list[int]):
        self.entries, self.cuts = entries, cuts

    def parts(self, vectors: pa.Array):
        """Per part the batch's parts and the entries, both in one kind of number that is exact for them."""
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        numbers = whole_numbers(values)
        small = numbers.dtype != object and all(
            abs(int(x)) < 2 ** 20 for book in self.entries for x in (book.min(initial=0), book.max(initial=0)))
        kind = np.float64 if small else object
        if not small:
            numbers = np.array([int(x) for x in numbers.ravel()], object).reshape(numbers.shape)
        for own, book in zip(np.split(numbers, self.cuts, 1), self.entries):
            yield own, Entries(book.astype(kind))

    def digest(self) -> str:
        """SHA-256 of all components as decimal integers, comma-joined."""
        return hashlib.sha256(",".join(str(int(x)) for book in self.entries for x in book.ravel()).encode()).hexdigest()


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the rounded-down mean of its parts."""
    def add(batches):
        total = {}
        for batch in batches:
            for part, (own, entries) in enumerate(books.parts(batch.column(0))):
                _, sums, counts = assign(own, entries)
                for entry in np.flatnonzero(counts):
                    row = np.append(sums[entry].astype(object), int(counts[entry]))
                    total[part, entry] = total.get((part, entry), 0) + row
        rows = [(part, entry, place, digit, amount) for (part, entry), row in total.items()
                for digit, amounts in enumerate(_digits(row)) for place, amount in enumerate(amounts)]
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                         ["part", "entry", "place", "digit", "amount"])

    sums = (vectors.select("embedding").mapInArrow(add, "part long, entry long, place long, digit long, amount long")
            .groupBy("part", "entry", "place", "digit").agg(F.sum("amount").alias("amount")).collect())  # one codebook's size
    total = [np.zeros((len(x), x.shape[1] + 1), object) for x in books.entries]
    for part, entry, place, digit, amount in sums:
        total[part][entry, place] += amount << (DIGIT * digit)
    new = [book.copy() for book in books.entries]
    for book, own in zip(new, total):
        used = own[:, -1] > 0
        book[used] = own[used, :-1] // own[used, -1:]
    return Codebooks(new, books.cuts)


def _finite(vector: str) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of the rows of ``vectors`` (vec_id long, embedding array of numbers, label).

    Components become floor(1024 * x). Each codebook starts as that part of the vectors with
    the smallest vec_ids; an entry that no part is nearest to stays as it is. Returns vec_id,
    label, code (the number of each part's entry in two or more hex digits), error (squared
    distance to the entries in whole numbers), label_error (its sum over equal labels, nulls
    together) and codebooks_sha256.

    Rows whose vector is null, empty or holds null or non-finite components are left out, and
    so are those without a vec_id or of another length than most. Rows that repeat a vec_id
    are rows like any other. Parts differ by one component where the length doesn't divide.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(_finite("embedding"), F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    size = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = size["n"] if size else parts
    kept = usable.where(F.size("embedding") == length)
    first = kept.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    numbers = whole_numbers(first.flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
    cuts = [len(x) for x in np.array_split(np.arange(length), parts)]
    cuts = np.cumsum(cuts)[:-1].tolist()
    whole = np.array([int(x) for x in numbers.ravel()], object).reshape(numbers.shape)
    books = Codebooks(np.split(whole, cuts, 1), cuts)
    for _ in range(rounds if size else 0):
        books = _improved(kept, books)
    digits = max(2, len(f"{entries - 1:x}"))

    def encode(batches):
        for batch in batches:
            code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, object)
            for own, book in books.parts(batch.column(1)):
                found, _, _ = assign(own, book)
                apart = own - book.values[found]
                error = error + (apart * apart).sum(1)
                code = code + np.array([f"{x:0{digits}x}" for x in found], object)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(code, pa.string()), pa.array([min(int(x), MOST) for x in error], pa.int64())],
                ["vec_id", "label", "code", "error"])

    label = kept.schema["label"].dataType.simpleString()
    coded = kept.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST)).cast("long").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
