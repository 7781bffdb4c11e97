"""Exact Jaccard similarity join over word shingles, in the metric space of shingle sets.

Unrelated documents all lie at distance 1 from each other, where no pivot can tell them
apart, so the join has two levels:

1. *Regions.* Two sets with Jaccard similarity s or more share at least ``SHARED`` of
   their first (1 - s) * n + ``SHARED`` shingles in any common order. Shingles that many
   documents share come last in that order, so a passage that recurs in unrelated texts
   ties nothing together. That takes two counts, as those that move up in place of common
   ones may be common too. Documents tied by such anchors form a region; documents of
   different regions cannot be linked.
2. *Pivots.* Inside a region a pivot gathers its cell, the documents within the link
   distance r = 1 - s. By the triangle inequality a cell can only link to documents
   within 2r of the pivot; these boundary documents are compared with the cell, the cell
   is closed, and the rest of the region is joined the same way, recursively.

Regions above ``region_shingles`` are joined by Spark over all their rows, one bounded
block of pivots at a time. Every link between different texts is taken into account.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.bitmaps import bitmap, contains
from loanflow.llm.words import mix, sequence_hashes, split_words, windows
from loanflow.operators.components import connected_components, staged
from loanflow.session import work_dir

#: Anchors that two linked documents are known to share (fewer for tiny documents).
SHARED = 3
#: A shingle that is an anchor of more documents than this comes late in the order.
COMMON = 8
#: Anchor groups up to this size are compared pair by pair, larger ones through their first document.
SMALL_GROUP = 16
#: Shingles of one region that one task takes (8 bytes each, some copies).
REGION_SHINGLES = 4_000_000
#: Shingles of the pivots that are compared with oversized regions at a time.
PIVOT_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter text is one shingle, no words are none."""
    for words in split_words(texts, lower=True):
        rows, _, hashes = windows(words, length)
        cuts = np.searchsorted(rows, np.arange(len(words.first)))
        whole, counts = sequence_hashes(words), np.diff(words.first)
        for row, count in enumerate(counts):
            if count >= length:
                shingles = np.sort(hashes[cuts[row]: cuts[row + 1]])
                keep = np.ones(len(shingles), bool)
                np.not_equal(shingles[1:], shingles[:-1], out=keep[1:])
                yield shingles[keep]
            else:
                yield whole[row: row + 1] if count else whole[:0]


def anchors_of(shingles: np.ndarray, percent: int, common: np.ndarray | None) -> np.ndarray:
    """The first shingles of a set, rare before common ones (a bitmap), that any linked set must meet."""
    if common is not None:
        late = contains(common, shingles)
        shingles = np.concatenate([shingles[~late], shingles[late]])
    overlap = -(-percent * len(shingles) // 100)
    return shingles[: len(shingles) - overlap + SHARED]


def next_anchors(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The shingles behind the first anchors of a set, two for each anchor that is common and will make room."""
    anchors = anchors_of(shingles, percent, None)
    return shingles[len(anchors):][: 2 * int(contains(common, anchors).sum())]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _described(docs: DataFrame, length: int, percent: int, shared: Broadcast | None = None) -> DataFrame:
    """Per row: doc_id, n_shingles, two keys of the set, anchors. ``shared`` holds the common shingles, if known."""
    def describe(batches):
        common = shared and shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sets = list(shingle_sets(part.column(1), length))
                sums = [mix(x).sum(dtype=np.uint64) for x in sets]
                others = [mix(~x).sum(dtype=np.uint64) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(np.array(sums, np.uint64).view(np.int64)),
                     pa.array(np.array(others, np.uint64).view(np.int64)),
                     _lists([anchors_of(x, percent, common) for x in sets])],
                    ["doc_id", "n_shingles", "key", "other_key", "anchors"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, key long, other_key long, anchors array<long>")


def _next_anchors(docs: DataFrame, length: int, percent: int, shared: Broadcast) -> DataFrame:
    """``next_anchors`` of every row that has any, as the column anchors."""
    def follow(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                found = [next_anchors(x, percent, shared.value) for x in shingle_sets(batch.column(0).slice(start, 2000), length)]
                yield pa.RecordBatch.from_arrays([_lists([x for x in found if len(x)])], ["anchors"])

    return docs.select("text").mapInArrow(follow, "anchors array<long>")


def _common_anchors(described: DataFrame) -> np.ndarray:
    """All anchors of more than ``COMMON`` documents, as a bitmap. A rare one found in it too comes late, which loses no link."""
    return bitmap(described.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
                  .where(F.col("count") > COMMON).select("anchor"))


def _common_shingles(docs: DataFrame, described: DataFrame, length: int, percent: int) -> Broadcast:
    """A bitmap of the shingles that come last in the order: common anchors, and common ones among those that replace them."""
    context = docs.sparkSession.sparkContext
    first = _common_anchors(described)
    return context.broadcast(first | _common_anchors(_next_anchors(docs, length, percent, context.broadcast(first))))


def _ties(described: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that tie regions together."""
    rows = described.where("doc_id is not null").select("doc_id", "n_shingles", F.explode("anchors").alias("anchor"))
    groups = (rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first_id"))
              .where("size > 1"))
    shared = rows.join(groups, "anchor")
    large = shared.where(F.col("size") > SMALL_GROUP).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    members = (shared.where(F.col("size") <= SMALL_GROUP).groupBy("anchor")
               .agg(F.sort_array(F.collect_list(F.struct("doc_id", "n_shingles"))).alias("members")))
    pairs = (members.select("members", F.posexplode("members").alias("place", "x"))
             .select("x", F.explode(F.slice("members", F.col("place") + 2, SMALL_GROUP)).alias("y"))
             .where(100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")))
    overlap = F.ceil(percent * F.greatest("x.n_shingles", "y.n_shingles") / 100)
    small = (pairs.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("met"), F.max(F.least(F.lit(SHARED), overlap)).alias("needed"))
             .where("met >= needed").select("a", "b"))
    return large.distinct().unionByName(small)


class Region:
    """Shingle sets with an inverted index, for counting overlaps with one set at a time."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles = values[order]

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each set of the region holds."""
        low, high = np.searchsorted(self.shingles, shingles), np.searchsorted(self.shingles, shingles, "right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.bincount(self.owners[at], minlength=len(self.sizes))


def join_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A component number for every non-empty set, by cells around pivots and their boundary."""
    region, component, open_ = Region(sets), np.arange(len(sets)), np.ones(len(sets), bool)

    def gather(pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Join the pivot with all it links to; returns its cell and the boundary within twice the distance."""
        common = region.overlaps(sets[pivot])
        union = region.sizes + len(sets[pivot]) - common
        cell = open_ & (100 * common >= percent * union)
        component[np.isin(component, component[cell])] = component[pivot]
        return cell, open_ & ~cell & (100 * common >= (2 * percent - 100) * union)

    for pivot in range(len(sets)):
        if open_[pivot]:
            cell, boundary = gather(pivot)
            for near in np.flatnonzero(boundary):
                if component[near] != component[pivot]:
                    gather(near)
                    open_[near] = False
            open_ &= ~cell
    return component


def _join_regions(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, linked_id) from rows (region, doc_id, text), each region within one task."""
    def join(batches):
        region, ids, sets = None, [], []

        def links():
            component = join_region(sets, percent)
            firsts = np.full(len(sets), np.iinfo(np.int64).max)
            np.minimum.at(firsts, component, np.array(ids, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(firsts[component])],
                                              ["doc_id", "linked_id"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for own, doc_id, shingles in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                                 shingle_sets(part.column(2), length)):
                    if own != region and sets:
                        yield links()
                        ids, sets = [], []
                    region = own
                    if len(shingles):
                        ids.append(doc_id)
                        sets.append(shingles)
        if sets:
            yield links()

    return (texts.select("region", "doc_id", "text").repartition("region").sortWithinPartitions("region")
            .mapInArrow(join, "doc_id long, linked_id long"))


def _join_oversized(texts: DataFrame, length: int, percent: int, folder: str, pivot_shingles: int) -> DataFrame:
    """(doc_id, linked_id) from regions of any size.

    Every round compares all rows with one bounded block of pivots. A document needs no
    turn as a pivot while it belongs to the largest component of its region. When another
    component becomes the largest, members of the former one wait for their turn again. In
    the end all documents that were no pivots are in one component of their region: pairs
    of them are linked already, and all other pairs have a pivot on one side.
    """
    def sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(2), length))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(found)],
                                             ["region", "doc_id", "shingles"])

    rows = staged(texts.select("region", "doc_id", "text").mapInArrow(
        sets, "region long, doc_id long, shingles array<long>"), folder, "oversized")
    waiting = rows.select("region", "doc_id", F.size("shingles").alias("n"), F.lit(False).alias("linked"))
    links, done = None, 0
    while True:
        first = (waiting.where(~F.col("linked")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(1000)
                 .select("doc_id", "n").toPandas())
        if first.empty:
            return links
        take = max(1, int((first.n.cumsum() <= pivot_shingles).sum()))
        pivot_ids = first.doc_id[:take].tolist()
        pivots = rows.where(F.col("doc_id").isin(pivot_ids)).select("doc_id", "shingles").toArrow()
        names = pivots["doc_id"].to_numpy()
        index = Region([np.array(x, np.int64).view(np.uint64) for x in pivots["shingles"].to_pylist()])

        def compare(batches, names=names, index=index):
            for batch in batches:
                ids, near = [], []
                for doc_id, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
                    own = shingles.values.to_numpy().view(np.uint64)
                    common = index.overlaps(own)
                    hits = names[100 * common >= percent * (index.sizes + len(own) - common)]
                    ids += [doc_id] * len(hits)
                    near += hits.tolist()
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.int64())],
                                                 ["doc_id", "linked_id"])

        found = staged(rows.select("doc_id", "shingles").mapInArrow(compare, "doc_id long, linked_id long"),
                       folder, f"pivots-{done}")
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links).withColumnRenamed("node", "doc_id")
        every = rows.select("region", "doc_id").distinct().join(labels, "doc_id")
        largest = (every.groupBy("region", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("region")
                   .agg(F.max_by("component", F.struct("size", "component")).alias("largest")))
        waiting = staged(waiting.where(~F.col("doc_id").isin(pivot_ids)).select("region", "doc_id", "n")
                         .join(labels, "doc_id", "left").join(largest, "region", "left")
                         .select("region", "doc_id", "n", F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
                                 .alias("linked")), folder, f"waiting-{done}")
        done += 1


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    region_shingles: int = REGION_SHINGLES, pivot_shingles: int = PIVOT_SHINGLES) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id long, text string): one row per input row.

    Words are runs without ASCII white space, A-Z lower-cased. Two documents link when
    their sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent``
    or more. Columns: doc_id, n_shingles, component_id (smallest doc_id reachable by
    links, itself included).

    A null, empty or blank text has no shingles and links with nothing; a text of fewer
    words is one shingle. A row without a doc_id links with nothing and has no
    component_id. Rows that repeat a doc_id get one component, with the links of each.
    """
    folder = work_dir(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = staged(_described(docs, shingle_words, percent), folder, "described")
    common = _common_shingles(docs, described, shingle_words, percent)
    ties = _ties(_described(docs, shingle_words, percent, common), percent)
    regions = staged(connected_components(ties), folder, "regions").toDF("doc_id", "region")

    # Equal sets are one point of the space: only the first document of each class is joined.
    known = described.select("doc_id", "n_shingles", "key", "other_key").join(regions, "doc_id").where("n_shingles > 0")
    classes = known.groupBy("region", "key", "other_key", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    members = staged(known.join(classes, ["region", "key", "other_key", "n_shingles"])
                     .select("region", "doc_id", "class_id", "n_shingles"), folder, "members")
    sizes = (classes.groupBy("region").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("sets"))
             .where("sets > 1"))
    points = classes.select("region", F.col("class_id").alias("doc_id")).distinct().join(sizes, "region")
    texts = docs.join(points, "doc_id")
    links = _join_regions(texts.where(F.col("total") <= region_shingles), shingle_words, percent)
    oversized = points.where(F.col("total") > region_shingles)
    if not oversized.isEmpty():
        links = links.unionByName(_join_oversized(docs.join(oversized, "doc_id"), shingle_words, percent, folder,
                                                  pivot_shingles))
    links = links.unionByName(members.select("doc_id", F.col("class_id").alias("linked_id")))
    found = connected_components(links.where("doc_id <> linked_id"))
    return (described.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
