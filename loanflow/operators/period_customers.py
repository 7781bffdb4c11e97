"""Distinct customers over any period, from one stored summary per application day.

A day's summary holds its number of applications and a HyperLogLog sketch of its customers.
Sketches combine without loss, so a customer who applies on several days counts once, and no
period needs the rows again. Days are also combined into blocks of 2, 4, 8 ... days; a period
is then put together from a few blocks instead of all its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.columns import usable_email
from loanflow.session import join_path

#: Binary logarithm of a sketch's cells: 16 KB at most, a standard error of 0.8 %.
SKETCH_BITS = 14


def daily_summaries(apps: DataFrame) -> DataFrame:
    """application_date, applications and a sketch of the customers; rows without a date are left out."""
    return (apps.filter(F.col("application_date").isNotNull()).groupBy("application_date")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.hll_sketch_agg(usable_email("customer_email"), SKETCH_BITS).alias("customers")))


def store_summaries(apps: DataFrame, folder: str, batch: int) -> None:
    """Write the summaries of one delivered batch; the same batch again replaces its own."""
    daily_summaries(apps).write.mode("overwrite").parquet(join_path(folder, f"batch={batch:08d}"))


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per application day over all batches in ``folder``."""
    return (spark.read.parquet(folder).groupBy("application_date")
            .agg(F.sum("applications").alias("applications"), F.hll_union_agg("customers").alias("customers")))


def customers_by_period(summaries: DataFrame, periods: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Per day with applications and per length in ``periods``: applications and estimated customers up to that day.

    ``summaries`` has one row per day. Returns period_end, period_days, applications (exact) and
    approx_customers. The estimate is exact for small numbers.
    """
    levels = max(periods).bit_length()
    days = summaries.withColumn("day", F.unix_date("application_date"))
    blocks = (days.select("applications", "customers", "day", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
              .groupBy("level", F.expr("shiftright(day, level)").alias("block"))
              .agg(F.sum("applications").alias("applications"), F.hll_union_agg("customers").alias("customers")))
    # Level by level, a period takes the block at either end that the next level's blocks can't cover.
    ends = (days.select(F.col("application_date").alias("period_end"), "day", F.explode(F.array(*map(F.lit, periods))).alias("period_days"))
            .select("period_end", "period_days", "day", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
            .withColumns({"low": F.expr("-shiftright(-(day - period_days + 1), level)"), "high": F.expr("shiftright(day + 1, level)")})
            .filter("low < high"))
    odd = lambda c: F.when(F.col(c).bitwiseAND(1) == 1, F.col(c) - (0 if c == "low" else 1))
    pieces = ends.select("period_end", "period_days", "level", F.explode(F.array_compact(F.array(odd("low"), odd("high")))).alias("block"))
    return (pieces.join(blocks, ["level", "block"]).groupBy("period_end", "period_days")
            .agg(F.sum("applications").alias("applications"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")))
