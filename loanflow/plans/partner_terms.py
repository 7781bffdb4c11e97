"""Data-quality limits agreed with installer partners, checked month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import half_up_fraction, month_label
from loanflow.functions.flags import APPLICATION_RULES, rule_failed


def partner_quality_contract(validated: DataFrame, terms: DataFrame) -> DataFrame:
    """Per partner, application month and agreed rule: failure rate, limit and whether it is broken.

    The limit in force is the one with the latest start on or before the month's first
    day; rules without one have no row. A rate equal to its limit is no breach. Rows are
    counted per partner and month before the limits are joined.
    """
    counts = (validated.filter(F.col("application_date").isNotNull() & F.col("installer_partner_id").isNotNull())
              .groupBy("installer_partner_id", F.trunc("application_date", "month").alias("_month"))
              .agg(F.count(F.lit(1)).alias("month_rows"),
                   *[F.count_if(rule_failed("data_quality_flags", r)).alias(r) for r in APPLICATION_RULES]))
    per_rule = counts.select("installer_partner_id", "_month", "month_rows", F.inline(F.array(*[
        F.struct(F.lit(r).alias("issue_type"), F.col(r).alias("failure_count")) for r in APPLICATION_RULES])))
    limits = terms.select("installer_partner_id", "issue_type", "valid_from", "max_failure_rate")
    failures, rows = F.col("failure_count"), F.col("month_rows")
    return (per_rule.join(limits, ["installer_partner_id", "issue_type"]).filter(F.col("valid_from") <= F.col("_month"))
            .groupBy("installer_partner_id", "_month", "issue_type", "failure_count", "month_rows")
            .agg(F.max_by("max_failure_rate", "valid_from").alias("max_failure_rate"))
            .select("installer_partner_id", month_label("_month").alias("cohort_month"), "issue_type",
                    "failure_count", "month_rows", half_up_fraction(failures, rows, 4).alias("failure_rate"),
                    "max_failure_rate", (failures / rows > F.col("max_failure_rate")).alias("breached")))
