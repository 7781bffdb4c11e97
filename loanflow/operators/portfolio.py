"""Enrichment of applications and the loan portfolio.

``cleaned_applications`` derives the customer-facing fields of every validated
application; ``latest_lms_update`` keeps one servicing update per application;
``loan_portfolio`` joins approved applications to that update and derives the
delinquency bucket, loan age and remaining balance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import (
    calendar_month_diff,
    delinquency_bucket,
    nan_to_null,
    normalize_email,
    risk_category,
    strict_iso_date,
    zoned_year_month,
)
from loanflow.functions.flags import rule_failed
from loanflow.operators.ordering import join_per_key, last_per_key
from loanflow.operators.validation import validate_applications, validate_lms


def as_utc(instant: dt.datetime) -> dt.datetime:
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def instant_literal(instant: dt.datetime):
    """A TIMESTAMP literal for an instant, whatever the session time zone."""
    micros = int(as_utc(instant).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def cleaned_applications(validated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Validated applications with normalised e-mail, risk and affordability.

    * ``customer_email`` stripped of whitespace at both ends and lowercased.
    * ``risk_category`` from the credit score (NaN and null are Unknown).
    * ``loan_to_income_ratio`` = amount / income when income > 0, else null.
    * ``processed_at`` = ``as_of`` on every row.
    """
    amount = nan_to_null(F.col("loan_amount_eur"))
    income = nan_to_null(F.col("annual_income_eur"))
    return validated.withColumns({
        "customer_email": normalize_email("customer_email"),
        "risk_category": risk_category("credit_score"),
        "loan_to_income_ratio": F.when((income > 0) & amount.isNotNull(), amount / income),
        "processed_at": instant_literal(as_of),
    })


def latest_update_order(date_column: str = "disbursement_date", order: str = "row_seq", tiebreak=None):
    """Ordering key of 'latest' updates: an undated update ranks above every
    date, then the later date, then the later delivery position, then
    ``tiebreak`` (for identical copies)."""
    d = F.col(date_column)
    parts = [d.isNull().alias("undated"), d.alias("d"), F.col(order).alias("o")]
    if tiebreak is not None:
        parts.append(tiebreak.alias("copy"))
    return F.struct(*parts)


def latest_lms_update(updates: DataFrame, date_column: str = "disbursement_date",
                      order: str = "row_seq", parse_dates: bool = True, tiebreak=None) -> DataFrame:
    """One update per application id (null being one id): the latest one.

    Latest means the greatest disbursement date with an undated update ranking
    highest, ties to the greatest delivery position. Computed with ``max_by``
    so partial aggregation absorbs hot ids.
    """
    src = updates
    if parse_dates:
        src = src.withColumn(date_column, strict_iso_date(F.col(date_column)))
    values = [c for c in src.columns if c != "application_id"]
    return last_per_key(src, "application_id", values, latest_update_order(date_column, order, tiebreak)) \
        .select(*src.columns)


def build_portfolio(cleaned: DataFrame, validated_lms: DataFrame, as_of: dt.datetime,
                    order: str = "row_seq") -> DataFrame:
    """Approved applications left-joined to their latest validated update.

    ``validated_lms`` must already carry a DATE ``disbursement_date`` (as
    ``validate_lms`` returns it); either side may come without its flags. Right-hand columns other than the
    application id are appended; names that clash with application columns
    (``row_seq``, ``updated_at``, ``source_file``) get the suffix ``_lms``.
    Exactly one output row per approved row.
    """
    approved = cleaned.filter(F.col("status") == F.lit("approved"))
    # Identical delivered copies differ only in the repeated-loan-id flag; the
    # copy delivered last (the flagged one) is kept, as keeping the last of a
    # sorted list does.
    flagged = "lms_quality_flags" in validated_lms.columns
    later_copy = rule_failed("lms_quality_flags", "duplicate_loan_id") if flagged else None
    latest = latest_lms_update(validated_lms, order=order, parse_dates=False, tiebreak=later_copy)
    right_cols = [c for c in latest.columns if c != "application_id"]
    clashes = set(right_cols) & set(approved.columns)
    out_right = [f"{c}_lms" if c in clashes else c for c in right_cols]
    renamed = latest.select(F.col("application_id").alias("_lms_app_id"),
                            *[F.col(c).alias(o) for c, o in zip(right_cols, out_right)])
    joined = join_per_key(approved, renamed, "application_id", "_lms_app_id", order)
    year, month = zoned_year_month(as_utc(as_of))
    return joined.select(
        *approved.columns, *out_right,
        delinquency_bucket("days_past_due").alias("delinquency_bucket"),
        calendar_month_diff(F.lit(year), F.lit(month), F.col("disbursement_date"))
        .alias("months_since_disbursement"),
        F.coalesce(nan_to_null(F.col("current_balance_eur")), nan_to_null(F.col("loan_amount_eur")))
        .alias("estimated_remaining_balance"),
    )


def loan_portfolio(apps: DataFrame, updates: DataFrame, as_of: dt.datetime,
                   order: str = "row_seq", copies: bool = True, place: Column | None = None) -> DataFrame:
    """The full chain from raw feeds: validate both, enrich, join.

    ``copies`` and ``place`` are those of ``not_first_per_key``, for both feeds.
    """
    validated = validate_applications(apps, order=order, copies=copies, place=place)
    cleaned = cleaned_applications(validated, as_of)
    lms = validate_lms(updates, apps, order=order, copies=copies, place=place)
    return build_portfolio(cleaned, lms, as_of, order=order)


def unflagged_portfolio(apps: DataFrame, updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The portfolio without the two flag columns, for reports that show no flags.

    No rule is checked, so the only join is that of applications to their latest update.
    """
    dated = updates.withColumn("disbursement_date", strict_iso_date("disbursement_date"))
    return build_portfolio(cleaned_applications(apps, as_of), dated, as_of)


def portfolio_as_of(apps: DataFrame, updates: DataFrame, t: dt.datetime,
                    order: str = "row_seq", place: Column | None = None) -> DataFrame:
    """The portfolio as it stood at instant ``t``, from the records known then.

    Rows recorded after ``t`` (and updates with no record time) are left out
    before anything is computed, so flags see only the kept rows; the filter
    reaches the Parquet scan.
    """
    ts = instant_literal(t)
    kept_apps = apps.filter(F.col("updated_at") <= ts)
    kept_updates = updates.filter(F.col("updated_at") <= ts)
    return loan_portfolio(kept_apps, kept_updates, t, order=order, place=place)
