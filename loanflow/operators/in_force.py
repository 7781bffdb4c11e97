"""Servicing updates judged by the application record in force at their time (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import nan_to_null
from loanflow.operators.ordering import with_running


def application_in_force(updates: DataFrame, apps: DataFrame) -> DataFrame:
    """Every servicing update with its application's newest record that is not younger than the update.

    Ids match as exact text, a null id a null one; of records with one time the last delivered
    counts. Both feeds are sorted together by id and time, and each update takes the record
    that was last before it, so a hot id is shared by several tasks. Without such a record, or
    without an ``updated_at``, application_row_seq, status and loan_amount_eur are null.
    """
    loan = ["loan_id", "current_balance_eur"]
    record = F.struct(F.col("row_seq").alias("application_row_seq"), "status", "loan_amount_eur")
    no_loan = [F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in loan]
    versions = (apps.filter(F.col("updated_at").isNotNull()).select("application_id", "updated_at", record.alias("record"), "row_seq")
                .distinct().select("application_id", "updated_at", F.lit(0).alias("feed"), "row_seq", *no_loan, "record"))
    rows = versions.unionByName(updates.select("application_id", "updated_at", F.lit(1).alias("feed"), "row_seq", *loan,
                                               F.lit(None).cast(versions.schema["record"].dataType).alias("record")))
    judged = with_running(rows, ["application_id"], ["updated_at", "feed", "row_seq"], latest={"in_force": F.col("record")})
    exceeds = nan_to_null(F.col("current_balance_eur")) > nan_to_null(F.col("in_force.loan_amount_eur"))
    return judged.filter("feed = 1").select(
        "row_seq", "loan_id", "application_id", "updated_at", "current_balance_eur", "in_force.*",
        F.coalesce(exceeds, F.lit(False)).alias("balance_exceeds_amount"))
