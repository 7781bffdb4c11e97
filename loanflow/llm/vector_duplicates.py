"""Near-duplicate embeddings: small-world graphs per shard, verified cosines, linked components.

Equal vectors are one point. The points are dealt over shards, each with its own graph,
and every point is searched in every shard. A search is widened while its beam is full of
links, and for the whole block while an audit against all vectors of the shard finds
missing ones; in the end such a block is compared with all of them. Candidates are kept by
their cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.files import create, new_file, open_stream
from loanflow.llm.small_world import SmallWorld
from loanflow.llm.words import mix
from loanflow.operators.components import connected_components, staged
from loanflow.session import work_dir

#: Vectors of a shard (every vector is searched in every shard, so few large ones are best), queries searched together, and about how many queries are audited in a shard.
SHARD_ROWS, BLOCK, AUDITS = 65_536, 512, 2_048
#: Nodes in the first beam, and the share of its true links that an audited vector must find on average.
BEAM, RECALL = 32, 0.99


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def linked(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, cosine: float,
           audited: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with at least that cosine. ``exact``, ``queries``: unit vectors in double precision."""
    single = queries.astype(np.float32)
    true = (queries[audited] @ exact.T >= cosine).sum(1)
    beam, todo, found = BEAM, np.arange(len(queries)), []
    while len(todo):
        full, size = [], max(8, BLOCK * BEAM // beam)
        for low in range(0, len(todo), size):
            own = todo[low: low + size]
            nodes, sims = graph.search(single[own], beam)
            row, place = np.nonzero((sims >= cosine - 1e-4) & (nodes >= 0))
            near = nodes[row, place]
            keep = np.einsum("nd,nd->n", queries[own[row]], exact[near]) >= cosine
            found.append((own[row[keep]], near[keep]))
            if beam < len(exact):
                full.append(own[sims[:, -1] >= cosine - 1e-4])
        query, node = (np.concatenate(x) for x in zip(*found))
        counts = np.bincount(query, minlength=len(queries))
        todo = np.concatenate(full) if full else todo[:0]
        recall = np.minimum(counts[audited], true)[true > 0] / true[true > 0]
        if len(recall) and recall.mean() < RECALL and not np.isin(audited, todo).any():
            if beam >= len(exact):
                return np.nonzero(queries @ exact.T >= cosine)
            todo = np.arange(len(queries))
        again = np.isin(query, todo)
        found, beam = [(query[~again], node[~again])], beam * 4
    return found[0]


def _labels(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The smallest node that each node reaches by the links."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def vector_duplicates(vectors: DataFrame, cosine: float = 0.95, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id long, embedding array of numbers) to others of that cosine or more.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable by links, itself included), kept (whether it is that one). All vectors must
    have one length; shorter or longer ones than the most frequent length, null and zero
    vectors, and those with null or non-finite components link with nothing, as do rows
    without a vec_id (kept: true). Rows that repeat a vec_id are copies like any other.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    sizes = rows.where(sound).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if sizes is None:
        return alone
    known = rows.where(sound & (F.size("embedding") == sizes["size"]))
    points = staged(known.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies")),
                    folder, "points")
    count = points.count()
    shards = -(-count // shard_rows)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def build(batches):
        held = {}
        for batch in batches:
            owner = batch.column(0).to_numpy()
            for shard in np.unique(owner):
                own = pa.array(owner == shard)
                held.setdefault(int(shard), []).append(batch.filter(own))
        for shard, parts in held.items():
            table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            unit = _unit(matrix(table.column(3)))
            order = np.argsort(table.column(1).to_numpy())
            unit = unit[order]
            path = new_file(folder, shard, "graph")
            with create(path) as out:
                out.write(SmallWorld.build(unit.astype(np.float32)).to_bytes(
                    names=table.column(1).to_numpy()[order], copies=table.column(2).to_numpy()[order], exact=unit))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path]})

    graphs = staged(points.select(F.pmod(F.xxhash64("point"), F.lit(shards)).cast("int").alias("shard"), "point", "copies",
                                  "embedding").repartition(shards, "shard").mapInArrow(build, "shard int, path string"),
                    folder, "graphs")
    paths = [r.path for r in graphs.orderBy("shard").collect()]  # one row for each shard

    def search(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 8 * BLOCK):
                part = batch.slice(low, 8 * BLOCK)
                ids, unit = part.column(0).to_numpy(), _unit(matrix(part.column(1)))
                audited = mix(ids.view(np.uint64)) % np.uint64(count) < AUDITS
                for path in paths:
                    with open_stream(path) as file:
                        graph, more = SmallWorld.from_bytes(file.read())
                    names, copies, exact = more["names"], more["copies"], more["exact"]
                    pairs = [(q + at, n) for at in range(0, len(ids), BLOCK)
                             for q, n in [linked(graph, exact, unit[at: at + BLOCK], cosine, np.flatnonzero(audited[at: at + BLOCK]))]]
                    query, node = (np.concatenate(x) for x in zip(*pairs))
                    other = ids[query] != names[node]
                    query, node = query[other], node[other]
                    total = np.bincount(query, copies[node], len(ids)).astype(np.int64)
                    every, place = np.unique(np.concatenate([ids[query], names[node]]), return_inverse=True)
                    label = _labels(place[: len(query)], place[len(query):], len(every))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([ids[total > 0], every])),
                         pa.array(np.concatenate([ids[total > 0], every[label]])),
                         pa.array(np.concatenate([total[total > 0], np.zeros(len(every), np.int64)]))],
                        ["point", "linked", "n"])

    tasks = max(shards * 4, spark.sparkContext.defaultParallelism * 2)
    found = staged(points.select("point", "embedding").repartition(tasks).mapInArrow(
        search, "point long, linked long, n long"), folder, "links")
    counts = found.groupBy("point").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("point", "linked").where("point <> linked")).withColumnRenamed("node", "point")
    result = (points.join(counts, "point", "left").join(groups, "point", "left")
              .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "point").alias("component_id")))
    linked_rows = (known.join(result, "embedding")
                   .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
    usable = F.coalesce(sound & (F.size("embedding") == sizes["size"]), F.lit(False))
    others = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                        F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return linked_rows.unionByName(others)
