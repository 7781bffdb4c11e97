"""Approximate and sampled summaries that stay cheap at any scale.

All of them aggregate partially on the map side (HyperLogLog++ registers,
quantile summaries, partial counts, per-partition top-k), so the shuffle
carries sketches rather than rows and a hot group never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import nan_to_null, usable_email
from loanflow.functions.flags import APPLICATION_RULES
from loanflow.operators.quality import explode_flags


def approx_distinct_customers(apps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per installer: exact rows and an HyperLogLog++ estimate of distinct customers."""
    return (apps.groupBy("installer_partner_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.approx_count_distinct(usable_email("customer_email"), rsd).alias("approx_customers")))


def approx_amount_quantiles(apps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per installation type: amount count and approximate 50th, 90th, 99th percentiles.

    ``percentile_approx`` returns observed values whose rank is within
    ``1 / accuracy`` of the requested quantile.
    """
    amount = nan_to_null(F.col("loan_amount_eur"))
    qs = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (apps.filter(amount.isNotNull())
            .groupBy("installation_type")
            .agg(F.count(F.lit(1)).alias("amounts"), qs.alias("_q"))
            .select("installation_type", "amounts",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_postal_codes(apps: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent raw postal codes with their counts.

    Counts per code are exact (partially aggregated); only the final ranking
    is a top-k, which Spark plans as a per-partition take-ordered.
    """
    return (apps.filter(F.col("postal_code").isNotNull())
            .groupBy("postal_code").agg(F.count(F.lit(1)).alias("approx_rows"))
            .orderBy(F.desc("approx_rows"), F.asc("postal_code"))
            .limit(top))


def sampled_quality_audit(validated: DataFrame, per_rule: int = 50, seed: int = 17) -> DataFrame:
    """Up to ``per_rule`` random distinct flagged rows per failed rule.

    Each (rule, row) gets a pseudo-random key from a seeded hash of the
    delivery position, so the draw is uniform without replacement and a
    recomputed task draws the same rows. ``dense_rank <= per_rule`` lets Spark
    keep only the best keys per partition before the shuffle; identical copies
    share a key and rank, and are folded afterwards.
    """
    rows = explode_flags(validated, "data_quality_flags", APPLICATION_RULES)
    key = F.xxhash64(F.col("issue_type"), F.col("row_seq"), F.lit(seed))
    w = Window.partitionBy("issue_type").orderBy(key, F.col("row_seq"))
    return (rows.withColumn("_r", F.dense_rank().over(w))
            .filter(F.col("_r") <= per_rule)
            .select("issue_type", "row_seq", "application_id")
            .dropDuplicates(["issue_type", "row_seq"]))
