"""Audit listings: repeated keys, broken links, excess balances, bad dates,
reconciliation between the feeds and late-delivered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import nan_to_null, strict_iso_date
from loanflow.operators.ordering import join_per_key
from loanflow.operators.validation import application_lookup


def duplicate_application_ids(apps: DataFrame) -> DataFrame:
    """Application ids (null being one value) on two or more rows."""
    return (apps.groupBy("application_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("row_seq").alias("first_row_seq"),
                 F.max("row_seq").alias("last_row_seq"),
                 F.count_distinct("status").alias("status_count"))
            .filter(F.col("row_count") >= 2))


def duplicate_loan_ids(updates: DataFrame) -> DataFrame:
    """Loan ids (null being one value) carried by two or more updates."""
    return (updates.groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("update_count"),
                 F.count_distinct("application_id").alias("application_count"),
                 F.min("row_seq").alias("first_row_seq"))
            .filter(F.col("update_count") >= 2))


def unlinked_updates(updates: DataFrame, apps: DataFrame) -> DataFrame:
    """Updates whose application id matches no application row (null matches null)."""
    ids = apps.select(F.col("application_id").alias("_app_key")).distinct().withColumn("_linked", F.lit(True))
    return (join_per_key(updates, ids, "application_id", "_app_key", "row_seq").filter(F.col("_linked").isNull())
            .select("row_seq", "loan_id", "application_id"))


def over_balance_updates(updates: DataFrame, apps: DataFrame) -> DataFrame:
    """Updates whose balance exceeds the amount of the application's last delivered row."""
    lookup = application_lookup(apps)
    balance = nan_to_null(F.col("current_balance_eur"))
    joined = join_per_key(updates, lookup, "application_id", "_app_key", "row_seq")
    return (joined.filter(balance > F.col("_original_amount"))
            .select("row_seq", "loan_id", "application_id", "current_balance_eur",
                    F.col("_original_amount").alias("original_amount_eur"),
                    (balance - F.col("_original_amount")).alias("excess_eur")))


def unparsable_disbursement_dates(updates: DataFrame) -> DataFrame:
    """Updates with a disbursement date text that is not a strict ISO calendar date."""
    raw = F.col("disbursement_date")
    return (updates.filter(raw.isNotNull() & strict_iso_date(raw).isNull())
            .select("row_seq", "loan_id", "application_id", "disbursement_date"))


def servicing_reconciliation(apps: DataFrame, updates: DataFrame) -> DataFrame:
    """Approved ids without updates, and updates for unapproved or unknown ids.

    An id is approved when its last delivered row says exactly 'approved'.
    One full outer join between the per-id summaries of both feeds.
    """
    app_state = (apps.filter(F.col("application_id").isNotNull())
                 .groupBy(F.col("application_id").alias("_aid"))
                 .agg(F.max_by(F.col("status") == F.lit("approved"), F.col("row_seq")).alias("_approved")))
    upd = (updates.filter(F.col("application_id").isNotNull())
           .groupBy(F.col("application_id").alias("_uid"))
           .agg(F.count(F.lit(1)).alias("update_count")))
    both = app_state.join(upd, app_state["_aid"] == upd["_uid"], "full_outer")
    approved = F.coalesce(F.col("_approved"), F.lit(False))
    issue = (F.when(F.col("_aid").isNull(), F.lit("update_without_application"))
             .when(F.col("_uid").isNull() & approved, F.lit("approved_without_update"))
             .when(F.col("_uid").isNotNull() & ~approved, F.lit("update_for_unapproved")))
    return (both.select(F.coalesce("_aid", "_uid").alias("application_id"), issue.alias("issue"),
                        F.coalesce(F.col("update_count"), F.lit(0)).cast("long").alias("update_count"))
            .filter(F.col("issue").isNotNull()))


def late_rows(df: DataFrame, table_name: str, block_rows: int = 1_000_000, tolerance_hours: float = 24.0) -> DataFrame:
    """Rows recorded over ``tolerance_hours`` before a row delivered earlier.

    For each row the reference is the greatest record time among rows with a
    smaller delivery position. Instead of one running window over the whole
    table (a single task), rows are cut into blocks of ``block_rows`` delivery
    positions, so blocks grow in number, not in size: a window per block gives
    the running maximum inside the block, and a prefix maximum over the
    per-block maxima (one row per block) carries it across blocks.
    """
    blocks = df.select("row_seq", "updated_at", F.floor(F.col("row_seq") / block_rows).alias("_blk"))
    per_block = blocks.groupBy("_blk").agg(F.max("updated_at").alias("_bmax"))
    prior_blocks = per_block.select(
        "_blk", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    w = (Window.partitionBy("_blk").orderBy("row_seq")
         .rangeBetween(Window.unboundedPreceding, -1))
    joined = blocks.withColumn("_inside", F.max("updated_at").over(w)).join(prior_blocks, "_blk", "left")
    prior = F.greatest(F.col("_inside"), F.col("_before"))
    lateness = (F.unix_micros(prior) - F.unix_micros(F.col("updated_at"))) / F.lit(3_600_000_000)
    return (joined.filter(F.col("updated_at").isNotNull() & prior.isNotNull()
                          & (lateness > F.lit(tolerance_hours)))
            .select(F.lit(table_name).alias("table_name"), "row_seq", "updated_at",
                    lateness.cast("double").alias("lateness_hours")))


def late_row_report(apps: DataFrame, updates: DataFrame) -> DataFrame:
    """Late rows of both feeds, tagged with their table."""
    return late_rows(apps, "loan_applications").unionByName(late_rows(updates, "servicing_updates"))
