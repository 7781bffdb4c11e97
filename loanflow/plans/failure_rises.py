"""Months in which an installer partner's failure rate for a rule rose for good (change-point detection)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import month_label
from loanflow.functions.flags import APPLICATION_RULES, rule_failed

#: Score from which on a rise raises an alert.
ALERT_SCORE = 20
#: Splits whose scores differ by less count as equal; the earliest of them is reported.
SAME_SCORE = 1e-6


def _likelihood(failed: Column, rows: Column) -> Column:
    """Log-likelihood of ``failed`` out of ``rows`` at their own rate."""
    part = lambda k: F.when(k > 0, k * F.log(k / rows)).otherwise(0.0)
    return part(failed) + part(rows - failed)


def partner_failure_rises(validated: DataFrame) -> DataFrame:
    """Per partner and rule the month that splits its rows best into a lower and a higher failure rate.

    ``score`` is twice the gain in log-likelihood of two rates over one. Partners whose rate never
    rises have no row. Returns installer_partner_id, issue_type, rise_month, rate_before,
    rate_after, score and alert (a score of ALERT_SCORE or more). Rows are counted per month
    first, so everything after that is a few rows per partner.
    """
    flag = lambda rule: F.count_if(rule_failed("data_quality_flags", rule))
    monthly = (validated.filter("installer_partner_id is not null and application_date is not null")
               .groupBy("installer_partner_id", month_label("application_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.struct(F.lit(r).alias("issue_type"), flag(r).alias("failed"))
                                                             for r in APPLICATION_RULES]).alias("rules"))
               .select("installer_partner_id", "month", "rows", F.inline("rules")))
    series = Window.partitionBy("installer_partner_id", "issue_type")
    before, every = series.orderBy("month").rowsBetween(Window.unboundedPreceding, -1), series
    total = monthly.select("installer_partner_id", "issue_type", "month",
                           *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("rows", "failed") for name, w in (("before", before), ("all", every))])
    after = total.withColumns({f"{c}_after": F.col(f"{c}_all") - F.col(f"{c}_before") for c in ("rows", "failed")})
    gain = [_likelihood(F.col(f"failed_{x}"), F.col(f"rows_{x}")) for x in ("before", "after", "all")]
    rises = (after.filter("cast(failed_after as decimal(20,0)) * rows_before > cast(failed_before as decimal(20,0)) * rows_after")
             .withColumn("score", 2 * (gain[0] + gain[1] - gain[2])).withColumn("best", F.max("score").over(series)))
    chosen = F.min(F.struct(F.col("month").alias("rise_month"), (F.col("failed_before") / F.col("rows_before")).alias("rate_before"),
                            (F.col("failed_after") / F.col("rows_after")).alias("rate_after"), "score"))
    return (rises.filter(F.col("score") >= F.col("best") - SAME_SCORE).groupBy("installer_partner_id", "issue_type").agg(chosen.alias("r"))
            .select("installer_partner_id", "issue_type", "r.*", (F.col("r.score") >= ALERT_SCORE).alias("alert")))
