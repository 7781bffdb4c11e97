"""The quality report of the application feed, kept current batch by batch.

Applying a batch reads the batch and what is known about the ids in it, never earlier
rows. Per id two facts are kept: that it was delivered, and whether one of its rows was
flagged. A row's own rules do not depend on other rows; only the repeated-id rule does,
and it is settled by whether the id is known. So all figures are sums of changes, each at
the delivery position where it happens, and the report as of any file's last row is a
running total.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import half_up_fraction
from loanflow.functions.flags import APPLICATION_RULES, any_failed, rule_failed
from loanflow.operators.buckets import BUCKETS, BucketTable
from loanflow.operators.components import staged
from loanflow.operators.quality import ranked_failures
from loanflow.operators.validation import validate_applications
from loanflow.session import join_path, work_dir
from loanflow.sources.sinks import is_complete

#: Delivery positions whose running totals one task computes.
BLOCK = 1 << 20
_RULES = {rule: f"n_{rule}" for rule in APPLICATION_RULES}
_FIGURES = ["records", "problematic", *_RULES.values()]
_REPORTS = ("batch bigint, written bigint, source_file string, last_row_seq bigint, "
            + ", ".join(f"{name} bigint" for name in _FIGURES))


def _id_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> BucketTable:
    return BucketTable(spark, join_path(root, "ids"), "application_id", buckets)


def _reports(spark: SparkSession, root: str, last_batch: int | None) -> DataFrame | None:
    """Stored figures per batch and file, without those of attempts that stopped before their batch was applied."""
    path = join_path(root, "reports")
    if last_batch is None or not is_complete(spark, path):
        return None
    rows = spark.read.schema(_REPORTS).parquet(path).filter(F.col("batch") <= last_batch)
    final = rows.groupBy("batch").agg(F.max("written").alias("written"))
    return rows.join(F.broadcast(final), ["batch", "written"])  # one row per batch


def apply_quality_batch(spark: SparkSession, root: str, batch: int, apps: DataFrame, buckets: int = BUCKETS) -> bool:
    """Bring the report stored below ``root`` up to date with application rows ``apps``.

    Batches are numbered upwards and come in ``row_seq`` order; copies of one row may be
    in two batches. Returns False, and changes nothing, when the batch was already applied.
    """
    ids = _id_table(spark, root, buckets)
    if ids.batch is not None and ids.batch >= batch:
        return False
    folder = work_dir(spark, "running-quality")
    rows = staged(validate_applications(apps).select("row_seq", "application_id", "source_file", "data_quality_flags"),
                  folder, "rows")
    flagged = any_failed("data_quality_flags")
    new = rows.groupBy("application_id").agg(
        F.min("row_seq").alias("first"), F.min(F.when(flagged, F.col("row_seq"))).alias("flagged_at"),
        F.lit(False).alias("known"), F.lit(False).alias("flagged"))
    touched = ids.touched(new)
    old = ids.read(touched)
    if old is not None:
        nowhere = F.lit(None).cast("bigint")
        new = new.unionByName(old.select("application_id", nowhere.alias("first"), nowhere.alias("flagged_at"),
                                         F.lit(True).alias("known"), "flagged"))
    # The first row of a known id repeats it, so that row is flagged whatever else it holds.
    turns = F.when(F.col("first").isNotNull() & ~F.col("flagged"),
                   F.when(F.col("known"), F.col("first")).otherwise(F.col("flagged_at")))
    per_id = staged(new.groupBy("application_id").agg(
        F.min("first").alias("first"), F.min("flagged_at").alias("flagged_at"), F.max("known").alias("known"),
        F.max("flagged").alias("flagged")).withColumn("turns", turns), folder, "ids")

    _store_figures(spark, root, ids.batch, batch, rows, per_id)
    ids.write(batch, per_id.select("application_id", (F.col("flagged") | F.col("turns").isNotNull()).alias("flagged")), touched)
    return True


def _store_figures(spark: SparkSession, root: str, last_batch: int | None, batch: int, rows: DataFrame, per_id: DataFrame) -> None:
    """Add the figures as of the last row of each file in the batch."""
    def changes(source: DataFrame, at: str, **figures) -> DataFrame:
        return source.filter(F.col(at).isNotNull()).select(
            F.col(at).alias("row_seq"), *[figures.get(name, F.lit(0)).cast("bigint").alias(name) for name in _FIGURES])

    own = {name: rule_failed("data_quality_flags", rule) for rule, name in _RULES.items()}
    steps = (changes(rows, "row_seq", records=F.lit(1), **own)
             .unionByName(changes(per_id.filter("known"), "first", n_id_duplicate=F.lit(1)))
             .unionByName(changes(per_id, "turns", problematic=F.lit(1)))
             .groupBy("row_seq").agg(*[F.sum(name).alias(name) for name in _FIGURES])
             .withColumn("block", F.floor(F.col("row_seq") / BLOCK)))
    inside = Window.partitionBy("block").orderBy("row_seq")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = steps.groupBy("block").agg(*[F.sum(name).alias(name) for name in _FIGURES]).select(
        "block", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"before_{name}") for name in _FIGURES])
    stored = _reports(spark, root, last_batch)
    last = stored and stored.orderBy(F.desc("last_row_seq"), F.desc("batch")).first()
    so_far = {name: last[name] if last else 0 for name in _FIGURES}
    files = rows.groupBy("source_file").agg(F.max("row_seq").alias("last_row_seq"))
    totals = steps.select("row_seq", "block", *[F.sum(name).over(inside).alias(name) for name in _FIGURES])
    report = (files.join(totals, F.col("last_row_seq") == F.col("row_seq")).join(blocks, "block").select(
        F.lit(batch).cast("bigint").alias("batch"), F.lit(time.time_ns()).alias("written"), "source_file", "last_row_seq",
        *[(F.col(name) + F.col(f"before_{name}") + F.lit(so_far[name])).alias(name) for name in _FIGURES]))
    report.write.mode("append").parquet(join_path(root, "reports"))


def quality_after_each_file(spark: SparkSession, root: str) -> DataFrame | None:
    """The report as it stood after the last row of each ``source_file``; None before the first batch.

    The row with the greatest ``last_row_seq`` is the current report.
    """
    stored = _reports(spark, root, _id_table(spark, root).batch)
    if stored is None:
        return None
    latest = stored.groupBy("source_file").agg(F.max_by(F.struct("last_row_seq", *_FIGURES), "batch").alias("r"))
    records, problematic = F.col("r.records"), F.col("r.problematic")
    return latest.select(
        "source_file", "r.last_row_seq", records.alias("total_records_processed"),
        problematic.alias("total_problematic_records"),
        half_up_fraction(records - problematic, records, 2, scale=100).alias("overall_health_percentage"),
        ranked_failures({rule: F.col(f"r.{name}") for rule, name in _RULES.items()}).alias("failures_by_type"))
