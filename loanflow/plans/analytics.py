"""Analytical reports over applications, the portfolio and servicing history.

Each function takes DataFrames and returns a DataFrame; rates are exact
half-up roundings of count ratios (see ``half_up_fraction``). Grouping keys
that are null form their own group, as in SQL ``GROUP BY``. Aggregations run
with partial (map-side) aggregation, so hot keys do not concentrate rows in
one task; windows only run over already-aggregated, bounded results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.columns import (
    DELINQUENCY_BUCKETS,
    bucket_severity,
    calendar_month_diff,
    delinquency_bucket,
    five_digit_postal,
    half_up_fraction,
    half_up_quotient,
    month_label,
    nan_to_null,
    risk_category,
    severity_bucket,
    strict_iso_date,
    strip,
    usable_email,
    utc_date,
)
from loanflow.functions.flags import APPLICATION_RULES, any_failed
from loanflow.operators.ordering import with_previous
from loanflow.operators.quality import rule_failures_by

APPROVED = "approved"


def _is_approved():
    return F.col("status") == F.lit(APPROVED)


def _not_current():
    return F.col("delinquency_bucket") != F.lit("Current")


def _rate(num, den):
    return half_up_fraction(num, den, 4)


# --- application cohorts ---------------------------------------------------

def monthly_cohorts(apps: DataFrame) -> DataFrame:
    """Per application month and installation type: count, volume, mean, approval rate.

    Newest month first. Every row counts, flagged or repeated.
    """
    amount = nan_to_null(F.col("loan_amount_eur"))
    return (apps.groupBy(month_label("application_date").alias("cohort_month"), "installation_type")
            .agg(F.count("application_id").alias("total_applications"),
                 F.sum(amount).alias("total_loan_volume"),
                 F.count(amount).alias("_n_amounts"),
                 F.count_if(_is_approved()).alias("_approved"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("cohort_month", "installation_type", "total_applications", "total_loan_volume",
                    half_up_quotient(F.col("total_loan_volume"), F.col("_n_amounts"), 2).alias("avg_loan_size"),
                    _rate(F.col("_approved"), F.col("_rows")).alias("approval_rate"))
            .orderBy(F.desc_nulls_last("cohort_month")))


def approval_by_risk_category(apps: DataFrame) -> DataFrame:
    """Per risk category: applications, approved ones, approval rate and volume."""
    return (apps.groupBy(risk_category("credit_score").alias("risk_category"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(_is_approved()).alias("approved"),
                 F.sum(nan_to_null(F.col("loan_amount_eur"))).alias("total_loan_volume"))
            .select("risk_category", "applications", "approved",
                    _rate(F.col("approved"), F.col("applications")).alias("approval_rate"),
                    "total_loan_volume"))


def application_funnel_rollup(apps: DataFrame) -> DataFrame:
    """Counts by month, type and status with subtotals (rollup).

    ``grouping_level`` is the number of rolled-up columns: 0 for full detail
    up to 3 for the overall total. Nulls in the data stay distinct from
    rolled-up columns because the level tells them apart.
    """
    return (apps.rollup(month_label("application_date").alias("cohort_month"),
                        F.col("installation_type"), F.col("status"))
            .agg(F.count(F.lit(1)).alias("applications"), F.grouping_id().alias("_gid"))
            .select("cohort_month", "installation_type", "status",
                    F.bit_count(F.col("_gid")).cast("int").alias("grouping_level"),
                    "applications"))


def top_installers_monthly(apps: DataFrame, top: int = 10) -> DataFrame:
    """Per application month, installers ranked by approved amount; top ``top`` with ties."""
    sums = (apps.filter(_is_approved() & F.col("application_date").isNotNull()
                        & F.col("installer_partner_id").isNotNull())
            .groupBy(month_label("application_date").alias("cohort_month"), "installer_partner_id")
            .agg(F.sum(nan_to_null(F.col("loan_amount_eur"))).alias("approved_amount_eur")))
    w = Window.partitionBy("cohort_month").orderBy(F.desc_nulls_last("approved_amount_eur"))
    return (sums.withColumn("rank_in_month", F.rank().over(w).cast("int"))
            .filter(F.col("rank_in_month") <= top))


def postal_area_concentration(apps: DataFrame) -> DataFrame:
    """Approved volume per two-digit postal area and its share of all approved volume."""
    area = F.when(five_digit_postal("postal_code"), F.substring(strip("postal_code"), 1, 2))
    approved = apps.filter(_is_approved()).select(
        area.alias("postal_area"), nan_to_null(F.col("loan_amount_eur")).alias("amount"))
    per_area = approved.groupBy("postal_area").agg(
        F.count(F.lit(1)).alias("approved_rows"), F.sum("amount").alias("approved_amount_eur"))
    total = approved.agg(F.sum("amount").alias("_total"))
    return (per_area.crossJoin(total)
            .select("postal_area", "approved_rows", "approved_amount_eur",
                    F.when(F.col("_total") != 0,
                           half_up_quotient(F.col("approved_amount_eur"), F.col("_total"), 4))
                    .alias("amount_share")))


def repeat_customers(apps: DataFrame) -> DataFrame:
    """Customers (normalised e-mail) with two or more distinct application ids."""
    email = usable_email("customer_email")
    return (apps.filter(email.isNotNull())
            .groupBy(email.alias("customer_email"))
            .agg(F.count_distinct("application_id").alias("applications"),
                 F.count_distinct(F.when(_is_approved(), F.col("application_id"))).alias("approved_applications"),
                 F.min("application_date").alias("first_application_date"),
                 F.max("application_date").alias("last_application_date"))
            .filter(F.col("applications") >= 2))


# --- flag-based quality breakdowns ----------------------------------------

def installer_rule_failures(validated: DataFrame) -> DataFrame:
    """Failures per installer partner and rule, with the installer's row count and rate."""
    return rule_failures_by(validated, "data_quality_flags", ["installer_partner_id"], APPLICATION_RULES,
                            total_name="installer_rows", rate_name="failure_rate")


def quality_trend_monthly(validated: DataFrame) -> DataFrame:
    """Failures per application month and rule, with the month's rows and share."""
    with_month = validated.withColumn("cohort_month", month_label("application_date"))
    return rule_failures_by(with_month, "data_quality_flags", ["cohort_month"], APPLICATION_RULES,
                            total_name="month_rows", rate_name="failure_share")


def source_file_quality(validated: DataFrame) -> DataFrame:
    """Quality per delivered export file: rows, flagged rows, flagged ids, health."""
    flagged = any_failed("data_quality_flags")
    return (validated.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(flagged).alias("flagged_rows"),
                 F.count_distinct(F.when(flagged, F.struct(F.col("application_id").alias("id"))))
                 .alias("problematic_ids"))
            .select("source_file", "row_count", "flagged_rows", "problematic_ids",
                    half_up_fraction(F.col("row_count") - F.col("problematic_ids"), F.col("row_count"), 2,
                                     scale=100).alias("health_percentage")))


# --- portfolio reports -------------------------------------------------------

def risk_watchlist(portfolio: DataFrame, max_score: float = 680, min_ratio: float = 0.35) -> DataFrame:
    """Loans with a credit score under ``max_score`` and a loan-to-income ratio above ``min_ratio``."""
    score = nan_to_null(F.col("credit_score"))
    ratio = nan_to_null(F.col("loan_to_income_ratio"))
    return (portfolio.filter((score < max_score) & (ratio > min_ratio))
            .select("application_id", "customer_email", "credit_score", "loan_to_income_ratio",
                    "risk_category", "loan_amount_eur")
            .orderBy(F.desc("loan_to_income_ratio")))


def installer_delinquency(portfolio: DataFrame) -> DataFrame:
    """Per installer: disbursed loans and the share not Current. Highest rate first."""
    return (portfolio.filter(F.col("loan_id").isNotNull())
            .groupBy("installer_partner_id")
            .agg(F.count(F.lit(1)).alias("total_loans"), F.count_if(_not_current()).alias("_late"))
            .select("installer_partner_id", "total_loans",
                    _rate(F.col("_late"), F.col("total_loans")).alias("delinquency_rate"))
            .orderBy(F.desc_nulls_last("delinquency_rate")))


def installer_delinquency_by_risk(portfolio: DataFrame) -> DataFrame:
    """Per installer and risk category: disbursed loans and the share not Current."""
    return (portfolio.filter(F.col("loan_id").isNotNull())
            .groupBy("installer_partner_id", "risk_category")
            .agg(F.count(F.lit(1)).alias("total_loans"), F.count_if(_not_current()).alias("_late"))
            .select("installer_partner_id", "risk_category", "total_loans",
                    _rate(F.col("_late"), F.col("total_loans")).alias("delinquency_rate")))


def cohort_delinquency(portfolio: DataFrame, thresholds=(30, 60, 90)) -> DataFrame:
    """Per disbursement month: loans and shares strictly over each days-past-due threshold."""
    dpd = nan_to_null(F.col("days_past_due"))
    aggs = [F.count("loan_id").alias("cohort_size"), F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(dpd > t).alias(f"_over{t}") for t in thresholds]
    return (portfolio.filter(F.col("disbursement_date").isNotNull())
            .groupBy(month_label("disbursement_date").alias("disbursement_cohort"))
            .agg(*aggs)
            .select("disbursement_cohort", "cohort_size",
                    *[_rate(F.col(f"_over{t}"), F.col("_rows")).alias(f"rate_{t}_plus") for t in thresholds])
            .orderBy(F.desc("disbursement_cohort")))


def installer_ranking(portfolio: DataFrame) -> DataFrame:
    """Installers ranked by funded amount within each installation type (ties share a rank)."""
    sums = (portfolio.filter(_is_approved() & F.col("loan_id").isNotNull())
            .groupBy("installer_partner_id", "installation_type")
            .agg(F.sum(nan_to_null(F.col("loan_amount_eur"))).alias("total_funded_amount")))
    w = Window.partitionBy("installation_type").orderBy(F.desc_nulls_last("total_funded_amount"))
    return sums.withColumn("installer_rank_by_type", F.rank().over(w).cast("int"))


def portfolio_kpis(portfolio: DataFrame) -> DataFrame:
    """Headline figures of the portfolio in one row."""
    has_loan = F.col("loan_id").isNotNull()
    return (portfolio.agg(
        F.count(F.lit(1)).alias("portfolio_rows"),
        F.count_distinct("loan_id").alias("loans"),
        F.count_if(~has_loan).alias("undisbursed_rows"),
        F.sum("estimated_remaining_balance").alias("exposure_eur"),
        F.count_if(_not_current()).alias("_late"),
        F.count_if(has_loan).alias("_disbursed"),
        F.count_if(F.col("delinquency_bucket") == "Default").alias("default_rows"))
        .select("portfolio_rows", "loans", "undisbursed_rows", "exposure_eur",
                _rate(F.col("_late"), F.col("_disbursed")).alias("not_current_share"),
                "default_rows"))


def loan_age_distribution(portfolio: DataFrame) -> DataFrame:
    """Loans and balances per months since disbursement (null: undisbursed or undated)."""
    return (portfolio.groupBy("months_since_disbursement")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("estimated_remaining_balance").alias("balance_eur")))


def risk_bucket_matrix(portfolio: DataFrame) -> DataFrame:
    """Loans and balance per (risk category, delinquency bucket) cell."""
    return (portfolio.groupBy("risk_category", "delinquency_bucket")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("estimated_remaining_balance").alias("balance_eur")))


def customer_exposure(portfolio: DataFrame) -> DataFrame:
    """Per customer e-mail: rows, distinct loans, exposure and worst bucket."""
    email = F.col("customer_email")
    return (portfolio.filter(email.isNotNull() & ~email.isin("", "nan"))
            .groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("portfolio_rows"),
                 F.count_distinct("loan_id").alias("loans"),
                 F.sum("estimated_remaining_balance").alias("exposure_eur"),
                 F.max(bucket_severity("delinquency_bucket")).alias("_worst"))
            .select("customer_email", "portfolio_rows", "loans", "exposure_eur",
                    severity_bucket(F.col("_worst")).alias("worst_bucket")))


def state_exposure(portfolio: DataFrame, installers: DataFrame) -> DataFrame:
    """Per installer's federal state: disbursed loans, exposure and share not Current.

    The partner list is joined after aggregating per installer, so the join
    sees one row per installer rather than one per loan.
    """
    per_installer = (portfolio.filter(F.col("loan_id").isNotNull())
                     .groupBy("installer_partner_id")
                     .agg(F.count(F.lit(1)).alias("_loans"),
                          F.sum("estimated_remaining_balance").alias("_exposure"),
                          F.count_if(_not_current()).alias("_late")))
    partners = installers.select(F.col("installer_partner_id").alias("_pid"), "state")
    joined = per_installer.join(partners, per_installer["installer_partner_id"] == partners["_pid"], "left")
    return (joined.groupBy("state")
            .agg(F.sum("_loans").alias("loans"), F.sum("_exposure").alias("exposure_eur"),
                 F.sum("_late").alias("_late"))
            .select("state", "loans", "exposure_eur",
                    _rate(F.col("_late"), F.col("loans")).alias("not_current_share")))


def installer_scorecard(validated: DataFrame, portfolio: DataFrame, installers: DataFrame) -> DataFrame:
    """Per installer seen in the applications: volume, approval, flags, funding and delinquency."""
    apps = (validated.groupBy("installer_partner_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(_is_approved()).alias("_approved"),
                 F.count_if(any_failed("data_quality_flags")).alias("_flagged")))
    loans = (portfolio.filter(F.col("loan_id").isNotNull())
             .groupBy(F.col("installer_partner_id").alias("_lid"))
             .agg(F.sum(nan_to_null(F.col("loan_amount_eur"))).alias("funded_amount"),
                  F.count(F.lit(1)).alias("_loans"),
                  F.count_if(_not_current()).alias("_late")))
    partners = installers.select(F.col("installer_partner_id").alias("_pid"), "partner_name", "state",
                                 "partner_tier")
    joined = (apps.join(loans, apps["installer_partner_id"].eqNullSafe(loans["_lid"]), "left")
              .join(partners, apps["installer_partner_id"] == partners["_pid"], "left"))
    loans_n = F.coalesce(F.col("_loans"), F.lit(0)).cast("long")
    return joined.select(
        "installer_partner_id", "partner_name", "state", "partner_tier", "applications",
        _rate(F.col("_approved"), F.col("applications")).alias("approval_rate"),
        _rate(F.col("_flagged"), F.col("applications")).alias("flagged_share"),
        "funded_amount", loans_n.alias("loans"),
        _rate(F.col("_late"), loans_n).alias("delinquency_rate"))


# --- servicing history -------------------------------------------------------

def vintage_curves(updates: DataFrame) -> DataFrame:
    """Share of snapshots over 30 days past due per disbursement month and months on book."""
    d = strict_iso_date("disbursement_date")
    day = utc_date("updated_at")
    snaps = (updates.filter(d.isNotNull() & F.col("updated_at").isNotNull())
             .select(month_label(d).alias("disbursement_cohort"),
                     calendar_month_diff(F.year(day), F.month(day), d).alias("months_on_book"),
                     "loan_id", nan_to_null(F.col("days_past_due")).alias("_dpd")))
    return (snaps.groupBy("disbursement_cohort", "months_on_book")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_distinct("loan_id").alias("loans"),
                 F.count_if(F.col("_dpd") > 30).alias("_over"))
            .select("disbursement_cohort", "months_on_book", "snapshots", "loans",
                    _rate(F.col("_over"), F.col("snapshots")).alias("rate_30_plus")))


def bucket_transitions(updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Consecutive snapshot pairs of each loan as (from_bucket, to_bucket) rows.

    Rows need a loan id and a record time; identical copies count once.
    """
    snaps = (updates.filter(F.col("loan_id").isNotNull() & F.col("updated_at").isNotNull())
             .select("loan_id", "updated_at", "row_seq", delinquency_bucket("days_past_due").alias("bucket")))
    pairs = with_previous(snaps, ["loan_id"], ["updated_at", "row_seq"], partitions)
    return (pairs.filter(F.col("_previous").isNotNull())
            .select(F.col("_previous.bucket").alias("from_bucket"), F.col("bucket").alias("to_bucket")))


def roll_rates(updates: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets and their share per starting bucket."""
    counts = bucket_transitions(updates).groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("from_bucket")
    return counts.withColumn("from_share", F.col("transitions") / F.sum("transitions").over(w))


def loan_start_state(updates: DataFrame) -> DataFrame:
    """Per loan id: the delinquency bucket of its latest snapshot.

    Latest by record time (a missing time ranks lowest), then delivery position.
    """
    order = F.struct(F.col("updated_at").isNotNull().alias("timed"), F.col("updated_at").alias("t"),
                     F.col("row_seq").alias("o"))
    return (updates.filter(F.col("loan_id").isNotNull())
            .groupBy("loan_id")
            .agg(F.max_by(F.col("days_past_due"), order).alias("_dpd"))
            .select("loan_id", delinquency_bucket("_dpd").alias("bucket")))


def delinquency_projection(updates: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans per bucket for each of the next ``months`` months.

    The start vector counts loans per bucket of their latest snapshot; each
    month multiplies it by the roll-rate matrix (a bucket with no observed
    move stays put). The 4-element vector and 4x4 matrix are built by
    aggregation and iterated with array functions inside one row, so nothing
    is collected to the Spark driver.
    """
    n = len(DELINQUENCY_BUCKETS)
    idx = F.array_position(F.array(*[F.lit(b) for b in DELINQUENCY_BUCKETS]), F.col("bucket")) - 1
    start = (loan_start_state(updates).select(idx.cast("int").alias("i"))
             .groupBy("i").agg(F.count(F.lit(1)).cast("double").alias("c"))
             .agg(F.map_from_entries(F.collect_list(F.struct("i", "c"))).alias("v0")))
    rates = roll_rates(updates)
    bucket_idx = F.array(*[F.lit(b) for b in DELINQUENCY_BUCKETS])
    cells = rates.select((F.array_position(bucket_idx, F.col("from_bucket")) - 1).cast("int").alias("i"),
                         (F.array_position(bucket_idx, F.col("to_bucket")) - 1).cast("int").alias("j"),
                         F.col("from_share").alias("s"))
    matrix = cells.agg(F.map_from_entries(F.collect_list(
        F.struct((F.col("i") * n + F.col("j")).alias("k"), F.col("s")))).alias("m"),
        F.collect_set("i").alias("rows_seen"))
    both = start.crossJoin(matrix)
    v0 = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                     lambda i: F.coalesce(F.element_at(F.col("v0"), i), F.lit(0.0)))

    def cell(i, j):
        observed = F.coalesce(F.element_at(F.col("m"), i * n + j), F.lit(0.0))
        stays = F.when(i == j, F.lit(1.0)).otherwise(F.lit(0.0))
        return F.when(F.array_contains(F.col("rows_seen"), i), observed).otherwise(stays)

    def step(history, _k):
        v = F.element_at(history, -1)
        nxt = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda j: F.aggregate(
            F.sequence(F.lit(0), F.lit(n - 1)), F.lit(0.0),
            lambda acc, i: acc + F.element_at(v, i + 1) * cell(i, j)))
        return F.concat(history, F.array(nxt))

    init = F.array(v0)
    path = F.aggregate(F.sequence(F.lit(1), F.lit(months)), init, step)
    projected = both.select(F.posexplode(F.slice(path, 2, months)).alias("k", "v"))
    return projected.select(
        (F.col("k") + 1).cast("int").alias("month_ahead"),
        F.posexplode("v").alias("b", "expected_loans")).select(
        "month_ahead", F.element_at(bucket_idx, F.col("b") + 1).alias("delinquency_bucket"),
        "expected_loans")
