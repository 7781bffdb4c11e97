"""Declared column expectations for both feeds and their pass rates.

An expectation names a table, a column and a predicate. Rows where the
predicate holds pass; rows where the column is null are skipped unless the
expectation is about nulls. All expectations of a table are evaluated in one
aggregation pass, then unpivoted to one row per expectation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import (
    EMAIL_PATTERN,
    VALID_INSTALLATION_TYPES,
    five_digit_postal,
    half_up_fraction,
    nan_to_null,
    strict_iso_date,
    strip,
)


@dataclass(frozen=True)
class Expectation:
    table: str
    name: str
    column: str
    check: Callable[[Column], Column]
    counts_nulls: bool = False


def _not_null(c: Column) -> Column:
    return c.isNotNull()


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda c: c.rlike(pattern)


def _in_set(values) -> Callable[[Column], Column]:
    return lambda c: c.isin(*values)


def _between(low, high) -> Callable[[Column], Column]:
    return lambda c: nan_to_null(c).between(low, high)


# The suite agreed with installer partners: one entry per expectation.
DEFAULT_SUITE = (
    Expectation("loan_applications", "application_id_present", "application_id", _not_null, True),
    Expectation("loan_applications", "application_id_format", "application_id", _matches(r"^APP[0-9]{10}$")),
    Expectation("loan_applications", "email_present", "customer_email", _not_null, True),
    Expectation("loan_applications", "email_format", "customer_email",
                lambda c: strip(c).rlike(EMAIL_PATTERN)),
    Expectation("loan_applications", "installer_id_format", "installer_partner_id",
                _matches(r"^INST_[0-9]{4}$")),
    Expectation("loan_applications", "installation_type_known", "installation_type",
                _in_set(VALID_INSTALLATION_TYPES)),
    Expectation("loan_applications", "system_size_positive", "system_size_kwp",
                lambda c: nan_to_null(c) > 0),
    Expectation("loan_applications", "loan_amount_range", "loan_amount_eur", _between(1000, 250000)),
    Expectation("loan_applications", "loan_term_range", "loan_term_months", _between(60, 240)),
    Expectation("loan_applications", "credit_score_range", "credit_score", _between(300, 850)),
    Expectation("loan_applications", "income_positive", "annual_income_eur", lambda c: nan_to_null(c) > 0),
    Expectation("loan_applications", "postal_code_five_digits", "postal_code", five_digit_postal),
    Expectation("loan_applications", "status_known", "status", _in_set(("approved", "declined", "pending"))),
    Expectation("servicing_updates", "loan_id_present", "loan_id", _not_null, True),
    Expectation("servicing_updates", "loan_id_format", "loan_id", _matches(r"^LN[0-9]{8}-[0-9]{10}$")),
    Expectation("servicing_updates", "application_id_present", "application_id", _not_null, True),
    Expectation("servicing_updates", "disbursement_date_iso", "disbursement_date",
                lambda c: strict_iso_date(c).isNotNull()),
    Expectation("servicing_updates", "balance_non_negative", "current_balance_eur",
                lambda c: nan_to_null(c) >= 0),
    Expectation("servicing_updates", "days_past_due_non_negative", "days_past_due",
                lambda c: nan_to_null(c) >= 0),
    Expectation("servicing_updates", "payment_status_known", "payment_status",
                _in_set(("current", "late", "delinquent", "default", "pending"))),
)


def check_table(df: DataFrame, table: str, suite=DEFAULT_SUITE) -> DataFrame:
    """Evaluate the expectations of ``table`` on ``df`` in one pass."""
    mine = [e for e in suite if e.table == table]
    aggs = []
    for i, e in enumerate(mine):
        c = F.col(e.column)
        applies = F.lit(True) if e.counts_nulls else c.isNotNull()
        aggs.append(F.count_if(applies).alias(f"_e{i}"))
        aggs.append(F.count_if(applies & F.coalesce(e.check(c), F.lit(False))).alias(f"_p{i}"))
    totals = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(e.name).alias("expectation"), F.lit(e.column).alias("column_name"),
                                 F.col(f"_e{i}").alias("evaluated_rows"), F.col(f"_p{i}").alias("passed_rows"))
                        for i, e in enumerate(mine)])
    return (totals.select(F.inline(entries))
            .select(F.lit(table).alias("table_name"), "expectation", "column_name", "evaluated_rows",
                    "passed_rows", half_up_fraction(F.col("passed_rows"), F.col("evaluated_rows"), 4)
                    .alias("pass_rate")))


def expectation_report(apps: DataFrame, updates: DataFrame, suite=DEFAULT_SUITE) -> DataFrame:
    """Pass rates of every expectation of both feeds."""
    return (check_table(apps, "loan_applications", suite)
            .unionByName(check_table(updates, "servicing_updates", suite)))
