"""How loans turn out over time: arrears at each month end, and how long loans last before they default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import (DELINQUENCY_BUCKETS, calendar_month_diff, delinquency_bucket, nan_to_null,
                                        risk_category, strict_iso_date, utc_date)
from loanflow.operators.ordering import join_per_key, last_per_key, with_previous
from loanflow.plans.history import LOAN

#: A loan defaults with its first update that is more days past due than this.
DEFAULT_DAYS = 90


def month_end_arrears(updates: DataFrame) -> DataFrame:
    """Number and balance of loans per delinquency bucket at the end of every month, in UTC.

    A loan counts from its first update on, in the state of its newest one. Only changes of
    state are summed up: a loan joins a bucket in one month and leaves it in a later one, so
    the work doesn't grow with the months that a loan stays the same. Balances that are null or
    NaN are ignored; balance_eur is null where there is no other.
    """
    day = utc_date("updated_at")
    state = F.struct(delinquency_bucket("days_past_due").alias("bucket"), nan_to_null(F.col("current_balance_eur")).alias("balance"))
    monthly = (updates.filter("loan_id is not null and updated_at is not null")
               .groupBy(*LOAN, (F.year(day) * 12 + F.month(day) - 1).alias("month"))
               .agg(F.max_by(state, F.struct("updated_at", "row_seq")).alias("state")))
    states = with_previous(monthly, LOAN, ["month"])

    def change(rows: DataFrame, of: str, sign: int) -> DataFrame:
        balance = F.col(f"{of}.balance")
        return rows.select("month", F.col(f"{of}.bucket").alias("delinquency_bucket"), F.lit(sign).alias("loans"),
                           (balance * sign).alias("balance"), F.when(balance.isNotNull(), sign).otherwise(0).alias("balances"))

    names = ["loans", "balance", "balances"]
    changes = (change(states, "state", 1).unionByName(change(states.filter("_previous is not null"), "_previous.state", -1))
               .groupBy("month", "delinquency_bucket").agg(*[F.sum(c).alias(c) for c in names]))
    grid = (changes.agg(F.explode(F.sequence(F.min("month"), F.max("month"))).alias("month"))
            .select("month", F.explode(F.array(*map(F.lit, DELINQUENCY_BUCKETS))).alias("delinquency_bucket")))
    so_far = Window.partitionBy("delinquency_bucket").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(changes, ["month", "delinquency_bucket"], "left").select(
        "month", "delinquency_bucket", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in names])
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.pmod("month", F.lit(12)) + 1)
    return totals.filter("loans > 0").select(label.alias("report_month"), "delinquency_bucket", "loans",
                                             F.when(F.col("balances") > 0, F.col("balance").cast("double")).alias("balance_eur"))


def time_to_default(updates: DataFrame, apps: DataFrame) -> DataFrame:
    """Share of loans that have not defaulted, by risk category and months on book (Kaplan-Meier).

    A loan leaves the count at its first update over DEFAULT_DAYS past due, or at its last update
    if it never is: such loans are still running and only count as long as they were seen. The
    category is that of the application's last delivered row. Returns risk_category,
    months_on_book, at_risk, defaults, last_seen and surviving_share.
    """
    date, day = strict_iso_date("disbursement_date"), utc_date("updated_at")
    months = calendar_month_diff(F.year(day), F.month(day), date)
    late = F.coalesce(nan_to_null(F.col("days_past_due")) > DEFAULT_DAYS, F.lit(False))
    loans = (updates.filter(F.col("loan_id").isNotNull() & (months >= 0)).select(*LOAN, months.alias("months"), late.alias("late"))
             .groupBy(*LOAN).agg(F.min(F.when(F.col("late"), F.col("months"))).alias("defaulted"), F.max("months").alias("seen")))
    scores = last_per_key(apps, "application_id", ["credit_score"], F.col("row_seq")).withColumnRenamed("application_id", "_application")
    ends = (join_per_key(loans, scores, "application_id", "_application", "loan_id")
            .groupBy(risk_category("credit_score").alias("risk_category"), F.coalesce("defaulted", "seen").alias("months_on_book"))
            .agg(F.count("defaulted").alias("defaults"), F.count_if(F.col("defaulted").isNull()).alias("last_seen")))
    by_month = Window.partitionBy("risk_category").orderBy("months_on_book")
    left = F.sum(F.col("defaults") + F.col("last_seen")).over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = F.product(1 - F.col("defaults") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ends.withColumn("at_risk", left).select("risk_category", "months_on_book", "at_risk", "defaults", "last_seen",
                                                   share.alias("surviving_share"))
