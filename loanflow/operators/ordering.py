"""Order-dependent operators written to survive skewed keys.

Delivery order (``row_seq``) decides which of several rows sharing a key is the
first or the last. A window partitioned by the key would put every row of a hot
key - the null id, or one partner's legacy loan id - into one task. These
helpers instead aggregate per key (partial aggregation on the map side keeps
the shuffle small whatever the skew) and join the per-key result back. Rows
with a null key, often the largest group, are spread over many join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.operators.components import staged
from loanflow.session import work_dir

COPY_TAG = "_copy_rank"

# Rows with a null key are spread over this many join keys.
NULL_SHARES = 1024


def with_copy_rank(df: DataFrame, order: str = "row_seq") -> DataFrame:
    """Number identical delivered copies 1, 2, ... within each order value.

    Rows repeated with the same ``order`` value are identical, so which copy
    is numbered 1 does not change any result. The window is partitioned by
    the order value itself: its groups are the copies of one row, so no group
    is large whatever the key skew, and the numbering does not depend on how
    the input happens to be partitioned.
    """
    if COPY_TAG in df.columns:
        return df
    w = Window.partitionBy(order).orderBy(order)
    return df.withColumn(COPY_TAG, F.row_number().over(w))


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, per_key_name: str, order: str) -> DataFrame:
    """Left join of ``rows`` with ``per_key`` (one row per text key), null matching null.

    The row of the null key is repeated once per share, and each of ``rows`` with
    a null key looks for the share that its ``order`` value hashes to. So no task
    gets all rows without a key, even when several joins on one key follow each
    other. ``per_key_name`` is not in the result.
    """
    share = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(order), F.lit(NULL_SHARES)).cast("int")).otherwise(0)
    shares = F.when(F.col(per_key_name).isNull(), F.sequence(F.lit(1), F.lit(NULL_SHARES))).otherwise(F.array(F.lit(0)))
    right = (per_key.withColumn("_right_share", F.explode(shares))
             .withColumn(per_key_name, F.coalesce(F.col(per_key_name), F.lit(""))))
    left = rows.withColumns({"_left_key": F.coalesce(F.col(key), F.lit("")), "_left_share": share})
    same = (F.col("_left_key") == F.col(per_key_name)) & (F.col("_left_share") == F.col("_right_share"))
    return left.join(right, same, "left").drop("_left_key", "_left_share", "_right_share", per_key_name)


def not_first_per_key(df: DataFrame, key: str, order: str = "row_seq", out: str = "_not_first",
                      copies: bool = True, place: Column | None = None) -> DataFrame:
    """Mark every row that is not the first of its key in ``order``.

    Null keys form one group. With ``copies`` (identical rows may share an
    order value) exactly one copy of the first row counts as first; pass
    ``copies=False`` when the order value is unique per row. ``place`` tells
    copies apart where rows come straight from files (``sources.tables.file_row``);
    without it they are numbered, which shuffles all columns once more.
    Returns ``df`` plus the boolean column ``out`` (and helper columns).
    """
    if copies and place is not None:
        at = F.when(F.col(order).isNotNull(), F.struct(F.col(order).alias("order"), F.col("_place").alias("place")))
        placed = df.withColumn("_place", place)
        firsts = placed.groupBy(F.col(key).alias("_k")).agg(F.min(at).alias("_first"))
        return join_per_key(placed, firsts, key, "_k", order).withColumn(out, at > F.col("_first")).drop("_first", "_place")
    tagged = with_copy_rank(df, order) if copies else df
    firsts = (tagged.groupBy(F.col(key).alias("_k"))
              .agg(F.min(F.col(order)).alias("_first")))
    joined = join_per_key(tagged, firsts, key, "_k", order)
    later = F.col(order) > F.col("_first")
    if copies:
        later = later | (F.col(COPY_TAG) > 1)
    return joined.withColumn(out, later).drop("_first")


def last_per_key(df: DataFrame, key: str, values: Sequence[str], order: Column,
                 prefix: str = "") -> DataFrame:
    """One row per key (null being one key) with ``values`` of its greatest ``order``.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs one
    row per map task rather than one task holding all of its rows.
    """
    payload = F.struct(*[F.col(v) for v in values])
    agg = df.groupBy(F.col(key)).agg(F.max_by(payload, order).alias("_last"))
    return agg.select(F.col(key), *[F.col(f"_last.{v}").alias(prefix + v) for v in values])


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Each row with ``_previous``, a struct of the row before it within its key, null for the first.

    Null parts of a key equal each other. ``order`` ends in a column that only
    identical copies share; copies count once. Rows are range-partitioned on key and
    order, so a hot key spreads over several partitions. Inside a partition a window
    finds the row before; the first row of a partition takes the last row of the one
    before it, from a table of one row per partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *key, *order).withColumn("_part", F.spark_partition_id())
    # Range bounds are sampled, so both uses below must read the same partitions.
    placed = staged(placed, work_dir(df.sparkSession, "previous-rows"), "rows")
    row = F.struct(*[F.col(c) for c in df.columns])
    w = Window.partitionBy("_part", *key).orderBy(*order)
    inside = placed.withColumn("_inside", F.lag(row).over(w)).withColumn("_head", F.row_number().over(w) == 1)
    tails = placed.groupBy("_part").agg(F.max_by(row, F.struct(*key, *order)).alias("_tail"))
    before = tails.select("_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_before"))
    carried = F.col("_head") & F.col("_before").isNotNull()
    for k in key:
        carried = carried & F.col(f"_before.{k}").eqNullSafe(F.col(k))
    linked = inside.join(F.broadcast(before), "_part", "left").select(
        *df.columns, F.when(carried, F.col("_before")).otherwise(F.col("_inside")).alias("_previous"))
    return linked.filter(F.col("_previous").isNull() | (F.col(f"_previous.{order[-1]}") != F.col(order[-1])))


def with_running(df: DataFrame, key: Sequence[str], order: Sequence[str], totals: dict[str, Column] | None = None,
                 latest: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """``df`` with running totals and latest non-null values of each key, up to and including each row.

    Null parts of a key equal each other, and nulls in ``order`` come first. Rows that are equal
    in ``order`` may follow each other either way. As in ``with_previous``, rows are
    range-partitioned, so a hot key spreads over several partitions; what earlier partitions
    hand on comes from a table of two rows per partition.
    """
    totals, latest = totals or {}, latest or {}
    names = [*totals, *latest]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumns({**totals, **latest}).repartitionByRange(n, *key, *order).withColumn("_part", F.spark_partition_id())
    placed = staged(placed, work_dir(df.sparkSession, "running"), "rows")

    def fold(w) -> dict[str, Column]:
        return ({c: F.sum(c).over(w) for c in totals} | {c: F.last(c, ignorenulls=True).over(w) for c in latest})

    def up_to(*by: str):
        return Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    edges = placed.groupBy("_part").agg(F.min(F.struct(*key)).alias("_head"), F.max(F.struct(*key)).alias("_tail"))
    in_tail = F.struct(*key).eqNullSafe(F.col("_tail"))
    given = placed.join(F.broadcast(edges), "_part").filter(in_tail).groupBy("_part", "_tail").agg(
        *[F.sum(c).alias(c) for c in totals],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in latest])
    nothing = [F.lit(None).cast(placed.schema[c].dataType).alias(c) for c in names]
    at_edges = (edges.select("_part", F.col("_head").alias("_key"), F.lit(0).alias("_side"), *nothing)
                .unionByName(given.select("_part", F.col("_tail").alias("_key"), F.lit(1).alias("_side"), *names)))
    carried = (at_edges.withColumns(fold(up_to("_key").orderBy("_part", "_side"))).filter("_side = 0")
               .select("_part", "_key", *[F.col(c).alias(f"_carried_{c}") for c in names]))
    inside = placed.withColumns(fold(up_to("_part", *key).orderBy(*order)))
    first = F.struct(*key).eqNullSafe(F.col("_key"))
    handed = {c: F.when(first, F.col(f"_carried_{c}")) for c in names}
    return (inside.join(F.broadcast(carried), "_part")
            .select(*df.columns, *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(handed[c], F.lit(0))).alias(c) for c in totals],
                    *[F.coalesce(F.col(c), handed[c]).alias(c) for c in latest]))
