"""Readers for the loan tables stored as Parquet.

Each reader takes the folder that holds the tables and returns a DataFrame with
the declared column order. Parquet gives column pruning and filter pushdown to
every job that reads only part of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

APPLICATION_COLUMNS = (
    "row_seq", "application_id", "customer_email", "installer_partner_id", "installation_type",
    "system_size_kwp", "loan_amount_eur", "loan_term_months", "application_date", "credit_score",
    "annual_income_eur", "postal_code", "status", "updated_at", "source_file",
)

SERVICING_COLUMNS = (
    "row_seq", "loan_id", "application_id", "disbursement_date", "current_balance_eur",
    "days_past_due", "payment_status", "last_payment_date", "next_payment_due", "updated_at",
    "source_file",
)

INSTALLER_COLUMNS = (
    "installer_partner_id", "partner_name", "state", "onboarded_on", "partner_tier", "active",
)

FEED_LINE_COLUMNS = ("feed", "file_name", "line_no", "line")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def file_row() -> Column:
    """A 64-bit hash of where a row lies on disk, which tells identical rows apart.

    It works on a table as read here, also after filters and new columns, but not
    after a join, an explode or a shuffle.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def read_applications(spark: SparkSession, base: str) -> DataFrame:
    """The origination feed: one row per delivered application record."""
    return read_table(spark, base, "loan_applications").select(*APPLICATION_COLUMNS)


def read_servicing(spark: SparkSession, base: str) -> DataFrame:
    """The servicing (LMS) feed: one row per delivered loan snapshot."""
    return read_table(spark, base, "servicing_updates").select(*SERVICING_COLUMNS)


def read_installers(spark: SparkSession, base: str) -> DataFrame:
    """The installer-partner master list."""
    return read_table(spark, base, "installers").select(*INSTALLER_COLUMNS)


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw export-file lines of both feeds, one row per physical line."""
    return read_table(spark, base, "feed_lines").select(*FEED_LINE_COLUMNS)
