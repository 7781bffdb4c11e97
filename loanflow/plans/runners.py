"""Table-level entry points: each function takes a session and the folder
holding the Parquet tables and returns the job's result as a DataFrame.

These are what a scheduler or notebook calls. Parameters with business meaning
(the report instant, thresholds) are keyword arguments with documented
defaults, so a run is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.flags import APPLICATION_RULES, LMS_RULES
from loanflow.operators import models as ml
from loanflow.operators import portfolio as pf
from loanflow.operators import sketches as sk
from loanflow.operators.email_repair import email_corrections
from loanflow.operators.expectations import expectation_report
from loanflow.operators.identity import resolve_customers
from loanflow.operators.in_force import application_in_force
from loanflow.operators.link_repair import repaired_links
from loanflow.operators.period_customers import customers_by_period as _customers_by_period
from loanflow.operators.period_customers import store_summaries, stored_summaries
from loanflow.operators import quality as q
from loanflow.operators.validation import validate_applications as _validate_apps
from loanflow.operators.validation import validate_lms as _validate_lms
from loanflow.plans import analytics as an
from loanflow.plans import audits as au
from loanflow.plans import history as hist
from loanflow.plans import concurrent_arrears as overlaps
from loanflow.plans import outcomes
from loanflow.plans.batch_job import run_quality_job
from loanflow.plans.failure_rises import partner_failure_rises as _failure_rises
from loanflow.plans.partner_terms import partner_quality_contract as _partner_contract
from loanflow.session import work_dir
from loanflow.sources.feed_csv import file_audit, parse_feed, rejected_lines
from loanflow.sources.sinks import publish_table, read_csv, read_json_document, write_csv, write_json_document
from loanflow.sources.tables import file_row, read_applications, read_feed_lines, read_installers, read_servicing, read_table

# Instant at which portfolio reports are evaluated unless a caller passes one:
# the first instant after the last month covered by the feeds.
REPORT_AS_OF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)

# Default instant for rebuilding the portfolio as it stood in the past.
HISTORY_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _apps(spark, base):
    return read_applications(spark, base)


def _updates(spark, base):
    return read_servicing(spark, base)


def _validated(spark, base):
    return _validate_apps(_apps(spark, base), place=file_row())


def _portfolio(spark, base, as_of):
    return pf.loan_portfolio(_apps(spark, base), _updates(spark, base), as_of, place=file_row())


def _unflagged(spark, base, as_of):
    return pf.unflagged_portfolio(_apps(spark, base), _updates(spark, base), as_of)


# --- validation and enrichment -------------------------------------------------

def validate_applications(spark: SparkSession, base: str) -> DataFrame:
    return _validated(spark, base)


def validate_lms(spark: SparkSession, base: str) -> DataFrame:
    return _validate_lms(_updates(spark, base), _apps(spark, base), place=file_row())


def cleaned_applications(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return pf.cleaned_applications(_validated(spark, base), as_of)


def loan_portfolio(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return _portfolio(spark, base, as_of)


def portfolio_as_of(spark: SparkSession, base: str, t: dt.datetime = HISTORY_AS_OF) -> DataFrame:
    return pf.portfolio_as_of(_apps(spark, base), _updates(spark, base), t, place=file_row())


def latest_lms_update(spark: SparkSession, base: str) -> DataFrame:
    return pf.latest_lms_update(_updates(spark, base))


# --- audits ------------------------------------------------------------------------

def unlinked_updates(spark: SparkSession, base: str) -> DataFrame:
    return au.unlinked_updates(_updates(spark, base), _apps(spark, base))


def over_balance_updates(spark: SparkSession, base: str) -> DataFrame:
    return au.over_balance_updates(_updates(spark, base), _apps(spark, base))


def duplicate_application_ids(spark: SparkSession, base: str) -> DataFrame:
    return au.duplicate_application_ids(_apps(spark, base))


def duplicate_loan_ids(spark: SparkSession, base: str) -> DataFrame:
    return au.duplicate_loan_ids(_updates(spark, base))


def unparsable_disbursement_dates(spark: SparkSession, base: str) -> DataFrame:
    return au.unparsable_disbursement_dates(_updates(spark, base))


def servicing_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return au.servicing_reconciliation(_apps(spark, base), _updates(spark, base))


def late_row_report(spark: SparkSession, base: str) -> DataFrame:
    return au.late_row_report(_apps(spark, base), _updates(spark, base))


def application_in_force_at_update(spark: SparkSession, base: str) -> DataFrame:
    return application_in_force(_updates(spark, base), _apps(spark, base))


def email_correction_candidates(spark: SparkSession, base: str) -> DataFrame:
    return email_corrections(_apps(spark, base))


def update_link_repair(spark: SparkSession, base: str) -> DataFrame:
    return repaired_links(_updates(spark, base), _apps(spark, base))


# --- quality reports -------------------------------------------------------------

def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return q.quality_report(_validated(spark, base))


def data_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return q.rule_counts(_validated(spark, base), "data_quality_flags", APPLICATION_RULES)


def problematic_application_ids(spark: SparkSession, base: str) -> DataFrame:
    return q.problematic_ids(_validated(spark, base), "data_quality_flags", "application_id")


def flag_explode(spark: SparkSession, base: str) -> DataFrame:
    return q.explode_flags(_validated(spark, base), "data_quality_flags", APPLICATION_RULES)


def lms_quality_report(spark: SparkSession, base: str) -> DataFrame:
    lms = validate_lms(spark, base)
    return q.quality_report(lms, flags="lms_quality_flags", id_col="loan_id", rules=LMS_RULES,
                            ids_field="problematic_loan_ids")


def installer_rule_failures(spark: SparkSession, base: str) -> DataFrame:
    return an.installer_rule_failures(_validated(spark, base))


def partner_quality_contract(spark: SparkSession, base: str) -> DataFrame:
    return _partner_contract(_validated(spark, base), read_table(spark, base, "partner_quality_terms"))


def partner_failure_rises(spark: SparkSession, base: str) -> DataFrame:
    return _failure_rises(_validated(spark, base))


def quality_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    return an.quality_trend_monthly(_validated(spark, base))


def source_file_quality(spark: SparkSession, base: str) -> DataFrame:
    return an.source_file_quality(_validated(spark, base))


# --- application analytics ---------------------------------------------------------

def monthly_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return an.monthly_cohorts(_apps(spark, base))


def approval_by_risk_category(spark: SparkSession, base: str) -> DataFrame:
    return an.approval_by_risk_category(_apps(spark, base))


def application_funnel_rollup(spark: SparkSession, base: str) -> DataFrame:
    return an.application_funnel_rollup(_apps(spark, base))


def top_installers_monthly(spark: SparkSession, base: str) -> DataFrame:
    return an.top_installers_monthly(_apps(spark, base))


def postal_area_concentration(spark: SparkSession, base: str) -> DataFrame:
    return an.postal_area_concentration(_apps(spark, base))


def repeat_customers(spark: SparkSession, base: str) -> DataFrame:
    return an.repeat_customers(_apps(spark, base))


# --- portfolio analytics -----------------------------------------------------------

def risk_watchlist(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.risk_watchlist(pf.cleaned_applications(_apps(spark, base), as_of).filter("status = 'approved'"))


def installer_delinquency(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.installer_delinquency(_unflagged(spark, base, as_of))


def installer_delinquency_by_risk(spark: SparkSession, base: str,
                                  as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.installer_delinquency_by_risk(_unflagged(spark, base, as_of))


def cohort_delinquency(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.cohort_delinquency(_unflagged(spark, base, as_of))


def installer_ranking(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.installer_ranking(_unflagged(spark, base, as_of))


def portfolio_kpis(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.portfolio_kpis(_unflagged(spark, base, as_of))


def loan_age_distribution(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.loan_age_distribution(_unflagged(spark, base, as_of))


def risk_bucket_matrix(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.risk_bucket_matrix(_unflagged(spark, base, as_of))


def customer_exposure(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.customer_exposure(_unflagged(spark, base, as_of))


def state_exposure(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return an.state_exposure(_unflagged(spark, base, as_of), read_installers(spark, base))


def installer_scorecard(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    validated = _validated(spark, base)
    return an.installer_scorecard(validated, _unflagged(spark, base, as_of), read_installers(spark, base))


# --- servicing history --------------------------------------------------------------

def vintage_curves(spark: SparkSession, base: str) -> DataFrame:
    return an.vintage_curves(_updates(spark, base))


def roll_rates(spark: SparkSession, base: str) -> DataFrame:
    return an.roll_rates(_updates(spark, base))


def delinquency_projection(spark: SparkSession, base: str) -> DataFrame:
    return an.delinquency_projection(_updates(spark, base))


def servicing_roll_forward(spark: SparkSession, base: str) -> DataFrame:
    return hist.servicing_roll_forward(_updates(spark, base))


def arrears_episodes(spark: SparkSession, base: str) -> DataFrame:
    return hist.arrears_episodes(_updates(spark, base))


def month_end_arrears(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.month_end_arrears(_updates(spark, base))


def time_to_default(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.time_to_default(_updates(spark, base), _apps(spark, base))


def concurrent_arrears(spark: SparkSession, base: str) -> DataFrame:
    return overlaps.concurrent_arrears(arrears_episodes(spark, base), customer_identity_resolution(spark, base))


def application_history(spark: SparkSession, base: str) -> DataFrame:
    return hist.application_history(_apps(spark, base))


# --- export files, outputs and publishing -------------------------------------------

def application_lines_parse(spark: SparkSession, base: str) -> DataFrame:
    return parse_feed(read_feed_lines(spark, base), "applications")


def lms_lines_parse(spark: SparkSession, base: str) -> DataFrame:
    return parse_feed(read_feed_lines(spark, base), "lms_updates")


def rejected_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return rejected_lines(read_feed_lines(spark, base))


def feed_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return file_audit(read_feed_lines(spark, base))


def quality_batch_run(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """Run the whole job on the export lines; outputs go below ``target``
    (by default a new folder below the session's checkpoint folder)."""
    target = target or work_dir(spark, "quality-job")
    return run_quality_job(spark, read_feed_lines(spark, base), target, as_of)


def portfolio_csv_export(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF,
                         target: str | None = None) -> DataFrame:
    """Write the portfolio as CSV and return what a CSV reader loads back."""
    target = target or work_dir(spark, "portfolio-csv")
    portfolio = _portfolio(spark, base, as_of)
    write_csv(portfolio, target)
    return read_csv(spark, target, portfolio.schema)


def report_json_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the quality report as one JSON document and return it read back."""
    target = target or work_dir(spark, "report-json")
    report = q.quality_report(_validated(spark, base))
    write_json_document(report, target)
    return read_json_document(spark, target, report.schema)


def portfolio_table_publish(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF,
                            table: str = "loan_portfolio_published", root: str | None = None) -> DataFrame:
    """Publish the portfolio as a table partitioned by disbursement month and read it back."""
    root = root or work_dir(spark, "portfolio-table")
    portfolio = _portfolio(spark, base, as_of).withColumn(
        "disbursement_cohort", F.date_format("disbursement_date", "yyyy-MM"))
    publish_table(spark, portfolio, table, root, partition_by=["disbursement_cohort"])
    return spark.table(table).select(*portfolio.columns)


# --- sketches, identity and models --------------------------------------------------

def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_distinct_customers(_apps(spark, base))


def customers_by_period(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Store a summary per application day below ``summaries`` and answer all periods from there."""
    summaries = summaries or work_dir(spark, "daily-customers")
    store_summaries(_apps(spark, base), summaries, 0)
    return _customers_by_period(stored_summaries(spark, summaries))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_amount_quantiles(_apps(spark, base))


def heavy_postal_codes(spark: SparkSession, base: str) -> DataFrame:
    return sk.heavy_postal_codes(_apps(spark, base))


def sampled_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    return sk.sampled_quality_audit(_validated(spark, base))


def customer_identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    return resolve_customers(_apps(spark, base))


def default_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    return ml.default_propensity(_apps(spark, base), _updates(spark, base))


def application_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return ml.anomaly_scores(_apps(spark, base))


def installer_segments(spark: SparkSession, base: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return ml.installer_segments(installer_scorecard(spark, base, as_of))


def expectation_suite_check(spark: SparkSession, base: str) -> DataFrame:
    return expectation_report(_apps(spark, base), _updates(spark, base))
