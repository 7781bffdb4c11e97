"""Rule checks for both feeds. Rules annotate rows and never remove them.

``validate_applications`` adds ``data_quality_flags`` to every application row;
``validate_lms`` parses the disbursement date and adds ``lms_quality_flags`` to
every servicing update. Both keep every input column and row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import (
    CREDIT_SCORE_RANGE,
    EMAIL_PATTERN,
    VALID_INSTALLATION_TYPES,
    email_missing,
    five_digit_postal,
    nan_to_null,
    strict_iso_date,
    strip,
)
from loanflow.functions.flags import pack_flags
from loanflow.operators.ordering import join_per_key, not_first_per_key


def application_rules(id_duplicate: str = "_not_first") -> list:
    """The nine application rules as (name, predicate) pairs, in check order."""
    amount = nan_to_null(F.col("loan_amount_eur"))
    score = nan_to_null(F.col("credit_score"))
    size = nan_to_null(F.col("system_size_kwp"))
    low, high = CREDIT_SCORE_RANGE
    missing_email = email_missing("customer_email")
    return [
        ("id_missing", F.col("application_id").isNull()),
        ("id_duplicate", F.col(id_duplicate)),
        ("negative_loan_amount", amount <= 0),
        ("credit_score_out_of_range", score.isNull() | (score < low) | (score > high)),
        ("invalid_postal_code", ~five_digit_postal("postal_code")),
        ("invalid_installation_type",
         ~F.coalesce(F.col("installation_type").isin(*VALID_INSTALLATION_TYPES), F.lit(False))),
        ("invalid_system_size", size <= 0),
        ("email_missing", missing_email),
        ("invalid_email_format",
         ~missing_email & ~F.coalesce(strip("customer_email").rlike(EMAIL_PATTERN), F.lit(False))),
    ]


def validate_applications(apps: DataFrame, order: str = "row_seq", copies: bool = True,
                          place: Column | None = None) -> DataFrame:
    """Flag each application row; ``order`` is the delivery-position column.

    The repeated-id rule spares the first row of each id in delivery order
    (null ids are one group, ids compare as exact text). It is computed with a
    per-id minimum joined back, so a hot id does not land in a single task.
    ``copies`` and ``place`` are those of ``not_first_per_key``.
    """
    cols = apps.columns
    marked = not_first_per_key(apps, "application_id", order=order, copies=copies, place=place)
    return marked.select(*cols, pack_flags(application_rules()).alias("data_quality_flags"))


def application_lookup(apps: DataFrame, order: str = "row_seq") -> DataFrame:
    """Per application id (null being one id): its last delivered amount.

    ``_app_key`` is the id, ``_linked`` is always true (an existence marker
    for outer joins) and ``_original_amount`` the loan amount of the row with
    the greatest delivery position, NaN read as null.
    """
    return (apps.groupBy(F.col("application_id").alias("_app_key"))
            .agg(F.max_by(nan_to_null(F.col("loan_amount_eur")), F.col(order)).alias("_original_amount"))
            .withColumn("_linked", F.lit(True)))


def validate_lms(updates: DataFrame, apps: DataFrame, order: str = "row_seq",
                 date_column: str = "disbursement_date", copies: bool = True, place: Column | None = None) -> DataFrame:
    """Flag each servicing update against the application feed.

    * ``duplicate_loan_id``: not the first update of its loan id in delivery
      order, whatever the application; null loan ids are one group.
    * ``unlinked_application``: no application row of any status has an equal
      id (exact text; a null id links only to a null id).
    * ``balance_exceeds_original``: the balance is above the amount of the
      linked application's last delivered row; nulls never flag.

    The disbursement date text becomes a DATE (strict ISO, else null).
    ``copies`` says whether identical rows may share an order value, and ``place``
    tells such copies apart, as in ``not_first_per_key``.
    """
    cols = updates.columns
    parsed = updates.withColumn(date_column, strict_iso_date(F.col(date_column)))
    marked = not_first_per_key(parsed, "loan_id", order=order, out="_dup_loan", copies=copies, place=place)
    lookup = application_lookup(apps, order=order)
    joined = join_per_key(marked, lookup, "application_id", "_app_key", order)
    balance = nan_to_null(F.col("current_balance_eur"))
    rules = [
        ("duplicate_loan_id", F.col("_dup_loan")),
        ("unlinked_application", F.col("_linked").isNull()),
        ("balance_exceeds_original", balance > F.col("_original_amount")),
    ]
    return joined.select(*cols, pack_flags(rules).alias("lms_quality_flags"))


__all__ = ["validate_applications", "validate_lms", "application_lookup", "application_rules"]
