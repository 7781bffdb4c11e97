"""What happened to loans and applications over time: balance movements, spells in
arrears and the versions of each application.

A loan is one (loan_id, application_id) pair, a null application id being one value,
because different loans share legacy loan ids. Rows equal in ``row_seq`` are copies and
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import month_label, nan_to_null, utc_date
from loanflow.operators.ordering import with_previous, with_running

LOAN = ["loan_id", "application_id"]
IN_TIME = ["updated_at", "row_seq"]

# The columns whose changes make a new version of an application.
CONTENT_COLUMNS = (
    "customer_email", "installer_partner_id", "installation_type", "system_size_kwp", "loan_amount_eur",
    "loan_term_months", "application_date", "credit_score", "annual_income_eur", "postal_code", "status",
)


def servicing_roll_forward(updates: DataFrame) -> DataFrame:
    """Per loan and month: opening balance, payments, arrears build-up and closing balance.

    Uses snapshots with a loan id, a record time and a balance. A change from one
    snapshot to the next belongs to the later one's month. Opening minus payments plus
    build-up is the closing balance, except in a loan's first month, which has no opening.
    """
    balance = nan_to_null(F.col("current_balance_eur"))
    snaps = (updates.filter(F.col("loan_id").isNotNull() & F.col("updated_at").isNotNull() & balance.isNotNull())
             .select(*LOAN, *IN_TIME, balance.alias("balance")))
    change = F.col("balance") - F.col("_previous.balance")
    order = F.struct(*IN_TIME)
    return (with_previous(snaps, LOAN, IN_TIME)
            .groupBy(*LOAN, month_label(utc_date("updated_at")).alias("balance_month"))
            .agg(F.min_by("_previous.balance", order).alias("opening_balance_eur"),
                 F.sum(F.when(change < 0, -change).otherwise(0.0)).alias("payments_eur"),
                 F.sum(F.when(change > 0, change).otherwise(0.0)).alias("arrears_build_up_eur"),
                 F.max_by("balance", order).alias("closing_balance_eur")))


def arrears_episodes(updates: DataFrame) -> DataFrame:
    """Unbroken runs of snapshots with days past due above 0, numbered per loan.

    ``cured_at`` is the record time of the loan's next snapshot after the run, null when
    there is none. Snapshots without a loan id or a record time are left out.
    """
    late = F.coalesce(nan_to_null(F.col("days_past_due")) > 0, F.lit(False))
    snaps = (updates.filter(F.col("loan_id").isNotNull() & F.col("updated_at").isNotNull())
             .select(*LOAN, *IN_TIME, "days_past_due", late.alias("late")))
    begins = F.col("late") & ~F.coalesce(F.col("_previous.late"), F.lit(False))
    # Snapshots behind a run keep its number, so the first of them is the cure.
    marked = with_previous(snaps, LOAN, IN_TIME).withColumn("begins", begins.cast("int")).drop("_previous")
    numbered = (with_running(marked, LOAN, IN_TIME, totals={"episode_no": F.col("begins")})
                .withColumn("episode_no", F.col("episode_no").cast("int")).filter("episode_no > 0"))
    in_run = lambda name: F.when(F.col("late"), F.col(name))
    peak = F.col("peak_days_past_due")
    return (numbered.groupBy(*LOAN, "episode_no")
            .agg(F.min(in_run("updated_at")).alias("started_at"), F.max(in_run("updated_at")).alias("last_seen_at"),
                 F.count_if("late").alias("snapshots"), F.max(in_run("days_past_due")).alias("peak_days_past_due"),
                 F.min(F.when(~F.col("late"), F.col("updated_at"))).alias("cured_at"))
            .select(*LOAN, "episode_no", "started_at", "last_seen_at", "snapshots", "peak_days_past_due",
                    F.when(peak <= 30, "Late").when(peak <= 90, "Delinquent").otherwise("Default").alias("worst_bucket"),
                    "cured_at"))


def application_history(apps: DataFrame) -> DataFrame:
    """Every version of each application, when it held and which columns changed.

    Of rows with equal id and record time the one delivered last counts. A row with the
    content of the row before it starts no version; null and NaN are equal. Windows run
    per application id; rows without an id are left out.
    """
    rows = (apps.filter(F.col("application_id").isNotNull())
            .groupBy("application_id", "updated_at")
            .agg(F.max_by(F.struct("row_seq", *CONTENT_COLUMNS), "row_seq").alias("r"))
            .select("application_id", "updated_at", "r.*"))
    w = Window.partitionBy("application_id").orderBy("updated_at")
    number = {name for name, kind in apps.dtypes if kind == "double"}
    plain = lambda name, col: nan_to_null(col) if name in number else col
    before = rows.withColumn("_before", F.lag(F.struct(*CONTENT_COLUMNS)).over(w))
    differs = [F.when(~plain(c, F.col(c)).eqNullSafe(plain(c, F.col(f"_before.{c}"))), F.lit(c)) for c in CONTENT_COLUMNS]
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = before.withColumn("changed_columns", changed).filter(first | (F.size("changed_columns") > 0))
    return versions.select("row_seq", "application_id", *CONTENT_COLUMNS,
                           F.row_number().over(w).cast("int").alias("version_no"),
                           F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(w).alias("valid_to"),
                           "changed_columns")
