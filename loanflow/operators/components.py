"""Connected components of a link table by random contraction.

In every round each node joins the neighbour (or itself) with the smallest random
hash, and links are rewritten between the joined nodes. The expected number of nodes
falls by a constant factor whatever the shape of the graph, so a chain of n links needs
about log(n) rounds. The first round goes by the nodes themselves: it ends at once the
many groups that are linked to their smallest node. The links of each round are written to
the shared work folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.session import join_path, work_dir


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``folder`` and read it back."""
    path = join_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (its first two columns).

    ``component`` is the smallest node reachable by links. Repeated links, links in
    both directions and links of a node to itself are fine; links with a null end are
    ignored, and no links give an empty table.
    """
    folder = work_dir(links.sparkSession, "components")
    left, right = links.columns[:2]
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    loops = staged(links, folder, "links")
    links = _undirected(loops)
    rounds: list[DataFrame] = []
    while True:
        links = staged(links, folder, f"links-{len(rounds)}")
        if links.isEmpty():
            break
        joined = _smallest_neighbour(links, len(rounds))
        rounds.append(joined)
        a, b = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        links = _undirected(links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    single = loops.where("a = b").select(F.col("a").alias("node")).distinct()
    if not rounds:
        return single.select("node", F.col("node").alias("component"))
    roots = rounds.pop().toDF("node", "root")
    while rounds:
        later = roots.toDF("joined", "later")
        roots = (rounds.pop().toDF("node", "joined").join(later, "joined", "left")
                 .select("node", F.coalesce("later", "joined").alias("root")))
    roots = staged(roots, folder, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    found = roots.join(smallest, "root").select("node", "component")
    alone = single.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(alone)


def _undirected(links: DataFrame) -> DataFrame:
    return (links.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _smallest_neighbour(links: DataFrame, seed: int) -> DataFrame:
    def ranked(node: str) -> Column:
        rank = F.xxhash64(F.col(node), F.lit(seed)) if seed else F.lit(0).cast("long")
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    both = links.select("a", ranked("b").alias("near")).unionByName(
        links.select(F.col("b").alias("a"), ranked("a").alias("near")))
    return (both.groupBy("a").agg(F.min("near").alias("near"))
            .select("a", F.least("near", ranked("a"))["node"].alias("to")))
