"""Exports, rebuilt history, projections, segments and expectations against separately computed answers."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanflow.functions.flags import LMS_RULES
from loanflow.operators.expectations import expectation_report
from loanflow.operators.models import anomaly_scores, installer_segments
from loanflow.operators.portfolio import loan_portfolio, portfolio_as_of
from loanflow.plans import runners
from tests.helpers import app_rows, assert_same_rows, lms_rows

UTC = dt.timezone.utc


def same_rows(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_portfolio_as_of_sees_only_earlier_records(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 9, 1)
    apps = app_rows(spark, [dict(application_id="A", updated_at=early), dict(application_id="B", updated_at=late),
                            dict(application_id="A", updated_at=late), dict(application_id="C", updated_at=early)])
    updates = lms_rows(spark, [dict(application_id="A", current_balance_eur=900.0, updated_at=early),
                               dict(application_id="A", current_balance_eur=100.0, updated_at=late),
                               dict(application_id="C", loan_id="LN2", updated_at=None)])
    found = {r.application_id: r for r in portfolio_as_of(apps, updates, dt.datetime(2024, 7, 1, tzinfo=UTC)).collect()}
    assert set(found) == {"A", "C"}
    assert found["A"].current_balance_eur == 900 and found["A"].row_seq == 1
    assert found["C"].loan_id is None
    timed = updates.where("updated_at is not null")
    end = dt.datetime(2025, 1, 1, tzinfo=UTC)
    same_rows(portfolio_as_of(apps, timed, end), loan_portfolio(apps, timed, end))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_read_back_equal(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    portfolio = runners.loan_portfolio(spark, base)  # an empty text is the same as none in CSV
    texts = {name: F.nullif(name, F.lit("")) for name, kind in portfolio.dtypes if kind == "string"}
    same_rows(runners.portfolio_csv_export(spark, base), portfolio.withColumns(texts))
    report = runners.data_quality_report(spark, base).toPandas()
    assert_same_rows(runners.report_json_export(spark, base).toPandas(), report)


def test_published_table_replaces_earlier_rows(spark, sf0001, odd):
    runners.portfolio_table_publish(spark, odd, table="published_portfolio")
    got = runners.portfolio_table_publish(spark, sf0001, table="published_portfolio")
    month = F.substring(F.col("disbursement_date").cast("string"), 1, 7)
    same_rows(got, runners.loan_portfolio(spark, sf0001).withColumn("disbursement_cohort", month))


def test_lms_quality_report_counts_flagged_rows(spark, sf0001):
    report = runners.lms_quality_report(spark, sf0001).first()
    rows = runners.validate_lms(spark, sf0001).select("loan_id", "lms_quality_flags").toPandas()
    failed = {rule: rows.lms_quality_flags.str.contains(f'"{rule}": ?true', regex=True) for rule in LMS_RULES}
    want = sorted(((-int(f.sum()), rule) for rule, f in failed.items() if f.any()))
    assert [(-r.failure_count, r.issue_type) for r in report.failures_by_type] == want
    ids = set(rows.loan_id[pd.concat(failed, axis=1).any(axis=1)].map(lambda x: None if pd.isna(x) else x))
    assert report.problematic_loan_ids == sorted(ids, key=lambda x: (x is not None, x or ""))
    assert report.summary_metrics.total_records_processed == len(rows)
    assert report.summary_metrics.total_problematic_records == len(ids)


def test_projection_multiplies_the_roll_rates(spark, sf0001):
    names = ["Current", "Late", "Delinquent", "Default"]
    shares = pd.DataFrame(0.0, names, names)
    for r in runners.roll_rates(spark, sf0001).collect():
        shares.loc[r.from_bucket, r.to_bucket] = r.from_share
    for name in names:
        if not shares.loc[name].any():
            shares.loc[name, name] = 1.0
    rows = runners._updates(spark, sf0001).where("loan_id is not null").toPandas()
    last = rows.sort_values(["updated_at", "row_seq"], na_position="first").groupby("loan_id").tail(1)
    days = last.days_past_due.fillna(0)
    now = pd.cut(days, [-float("inf"), 0, 30, 90, float("inf")], labels=names).value_counts().reindex(names).astype(float)
    got = runners.delinquency_projection(spark, sf0001).toPandas().set_index(["month_ahead", "delinquency_bucket"])
    assert len(got) == 48
    for month in range(1, 13):
        now = now @ shares
        for name in names:
            assert got.loc[(month, name), "expected_loans"] == pytest.approx(now[name], rel=1e-3, abs=1e-6)


def test_segments_tell_unlike_installers_apart(spark):
    """Made-up profiles: small partners with clean books and large ones with many arrears."""
    rows = [(f"S{i}", 10 + i, 5, 0.9, 0.01, 1e4 + i, 0.0) for i in range(8)]
    rows += [(f"L{i}", 5000 + i, 900, 0.4, 0.5, 1e8 + i, 0.6) for i in range(8)] + [(None, 12, 0, None, None, None, None)]
    card = spark.createDataFrame(rows, "installer_partner_id string, applications long, loans long, approval_rate double, "
                                       "flagged_share double, funded_amount double, delinquency_rate double")
    found = {r.installer_partner_id: r.segment for r in installer_segments(card, k=3).collect()}
    assert len(found) == 17
    small, large = ({found[f"{x}{i}"] for i in range(8)} for x in "SL")
    assert len(small) == len(large) == 1 and small != large


def test_segments_read_the_scorecard_once(spark):
    """Made-up profiles that are counted whenever they are computed."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = [(f"P{i}", 10 * i, i, 0.5, 0.1, 1e4 * i, 0.2) for i in range(12)]
    card = spark.createDataFrame(rows, "installer_partner_id string, applications long, loans long, approval_rate double, "
                                       "flagged_share double, funded_amount double, delinquency_rate double")
    assert installer_segments(card.mapInPandas(count, card.schema), k=2).count() == 12
    assert computed.value == 12


def test_expectations_count_rows_that_pass(spark):
    nan = float("nan")
    apps = app_rows(spark, [dict(application_id="APP0000000001"), dict(application_id=None, credit_score=nan),
                            dict(application_id="app1", credit_score=900.0), dict(application_id="APP0000000002", credit_score=None)])
    updates = lms_rows(spark, [dict(disbursement_date="2024-02-30"), dict(disbursement_date="2024-02-29"),
                               dict(disbursement_date=None)])
    found = {(r.table_name, r.expectation): (r.evaluated_rows, r.passed_rows, r.pass_rate)
             for r in expectation_report(apps, updates).collect()}
    assert found["loan_applications", "application_id_present"] == (4, 3, 0.75)
    assert found["loan_applications", "application_id_format"] == (3, 2, 0.6667)
    assert found["loan_applications", "credit_score_range"] == (3, 1, 0.3333)
    assert found["servicing_updates", "disbursement_date_iso"] == (2, 1, 0.5)
    assert found["servicing_updates", "payment_status_known"] == (3, 3, 1.0)


def test_an_entry_error_scores_highest(spark):
    rows = [dict(application_id=f"A{i}", loan_amount_eur=9000.0 + 100 * i, annual_income_eur=40000.0 + 500 * i,
                 system_size_kwp=4.0 + i / 10, credit_score=650.0 + i) for i in range(30)]
    rows[17]["loan_amount_eur"] = 9_000_000.0
    best = anomaly_scores(app_rows(spark, rows)).orderBy(F.desc("anomaly_score")).first()
    assert best.application_id == "A17" and best.top_feature in ("log_amount", "amount_per_kwp")
