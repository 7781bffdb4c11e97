"""Data-quality reporting over packed rule flags.

Every function takes the flag column and the id column as arguments, so the
same code reports on the application feed (keyed by application id) and on
the servicing feed (keyed by loan id). Counting happens in one distributed
pass with partial aggregation; only the per-rule totals (one row per rule)
and the final one-row report are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.columns import half_up_fraction
from loanflow.functions.flags import APPLICATION_RULES, any_failed, failed_rules, rule_failed


def rule_counts(df: DataFrame, flags: str, rules: Sequence[str]) -> DataFrame:
    """One row per rule failing at least once: issue_type, failure_count.

    Sorted by count descending, then rule name.
    """
    totals = df.agg(*[F.count_if(rule_failed(flags, r)).alias(f"_n{i}") for i, r in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(r).alias("issue_type"), F.col(f"_n{i}").alias("failure_count"))
                      for i, r in enumerate(rules)])
    return (totals.select(F.inline(pairs))
            .filter(F.col("failure_count") > 0)
            .orderBy(F.desc("failure_count"), F.asc("issue_type")))


def explode_flags(df: DataFrame, flags: str, rules: Sequence[str],
                  keep: Sequence[str] = ("row_seq", "application_id")) -> DataFrame:
    """One row per input row and failed rule: ``keep`` columns plus issue_type."""
    return df.select(*keep, F.explode(failed_rules(flags, rules)).alias("issue_type"))


def problematic_ids(df: DataFrame, flags: str, id_col: str) -> DataFrame:
    """Distinct ids (null being one value) of rows failing at least one rule."""
    return df.filter(any_failed(flags)).select(id_col).distinct()


def ranked_failures(counts: dict[str, Column]) -> Column:
    """Array of (issue_type, failure_count) for rules that fail, most failures first, then by name."""
    pairs = F.array(*[F.struct((-n).alias("n"), F.lit(rule).alias("issue_type")) for rule, n in counts.items()])
    return F.transform(F.sort_array(F.filter(pairs, lambda c: c["n"] < 0)), lambda c: F.struct(
        c["issue_type"].alias("issue_type"), (-c["n"]).alias("failure_count")))


def quality_report(df: DataFrame, flags: str = "data_quality_flags", id_col: str = "application_id",
                   rules: Sequence[str] = APPLICATION_RULES,
                   ids_field: str = "problematic_application_ids") -> DataFrame:
    """The one-row quality report: summary metrics, failures per rule, flagged ids.

    The metrics are rows, distinct flagged ids (null counted once) and the health
    percentage. Rows are counted per id in one pass, and all figures come from
    these counts. The flagged ids form one ascending array (code-point order,
    null first), one value by definition of the report.
    """
    per_id = df.groupBy(F.col(id_col).alias("id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(any_failed(flags)).alias("_flagged"),
        *[F.count_if(rule_failed(flags, r)).alias(f"_n{i}") for i, r in enumerate(rules)])
    whole = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.count_if("_flagged").alias("problematic"),
        F.sort_array(F.collect_list(F.when(F.col("_flagged"), F.struct("id")))).alias("_ids"),
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_n{i}") for i in range(len(rules))])
    rows, problematic = F.col("rows"), F.col("problematic")
    failures = ranked_failures({r: F.col(f"_n{i}") for i, r in enumerate(rules)})
    return whole.select(
        F.struct(rows.alias("total_records_processed"), problematic.alias("total_problematic_records"),
                 half_up_fraction(rows - problematic, rows, 2, scale=100).alias("overall_health_percentage"))
        .alias("summary_metrics"),
        failures.alias("failures_by_type"),
        F.transform("_ids", lambda s: s["id"]).alias(ids_field))


def rule_failures_by(df: DataFrame, flags: str, group: Sequence[str], rules: Sequence[str],
                     total_name: str, rate_name: str) -> DataFrame:
    """Per group and failing rule: failure count, group rows and their share.

    One aggregation per group computes every rule count at once; the result is
    unpivoted to one row per (group, rule) with at least one failure.
    """
    totals = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(rule_failed(flags, r)).alias(f"_n{i}") for i, r in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(r).alias("issue_type"), F.col(f"_n{i}").alias("failure_count"))
                      for i, r in enumerate(rules)])
    return (totals.select(*group, total_name, F.inline(pairs))
            .filter(F.col("failure_count") > 0)
            .select(*group, "issue_type", "failure_count", total_name,
                    half_up_fraction(F.col("failure_count"), F.col(total_name), 4).alias(rate_name)))
