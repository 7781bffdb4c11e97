"""The five business reports over nine applications and eight loans, against answers computed by hand."""

import datetime as dt

import pytest

from loanflow.operators.portfolio import loan_portfolio
from loanflow.plans import analytics
from tests.helpers import app_rows, lms_rows

JANUARY, FEBRUARY = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
HEAT = "heat_pump"

# id, partner, amount, income, score, days past due, disbursed on; more columns
LOANS = [
    ("A", "P1", 10000.0, 20000.0, 679.0, 31.0, "2024-01-05", {}),
    ("B", "P1", 20000.0, 20000.0, 680.0, 0.0, "2024-01-20", dict(application_date=FEBRUARY)),
    ("C", "P2", 30000.0, 100000.0, 600.0, 91.0, "2024-02-10", {}),
    ("D", "P2", None, 50000.0, 500.0, None, "2024-01-31", dict(installation_type=HEAT)),
    ("G", "P1", 5000.0, 100000.0, 700.0, 1.0, "2024-01-07", {}),
    ("H", "P4", 30000.0, 1e6, 700.0, 30.0, "2024-02-01", dict(application_date=None)),
    ("I", "P5", 100.0, 1e6, 700.0, 60.0, "2024-02-02", dict(application_date=None)),
    ("J", "P5", 35.0, 100.0, 500.0, float("nan"), "TBD", dict(installation_type=HEAT, application_date=FEBRUARY)),
]
NOT_SERVICED = [
    dict(application_id="E", installer_partner_id="P3", loan_amount_eur=30000.0, annual_income_eur=60000.0, credit_score=679.5),
    dict(application_id="F", installer_partner_id="P1", loan_amount_eur=7000.0, annual_income_eur=1000.0, credit_score=500.0, status="declined"),
    dict(application_id=None, loan_amount_eur=float("nan"), status="pending", application_date=FEBRUARY),
]


@pytest.fixture(scope="module")
def apps(spark):
    serviced = [{**dict(application_id=i, installer_partner_id=p, loan_amount_eur=amount, annual_income_eur=income, credit_score=score), **more}
                for i, p, amount, income, score, _, _, more in LOANS]
    return app_rows(spark, [{"application_date": JANUARY, **row} for row in serviced + NOT_SERVICED])


@pytest.fixture(scope="module")
def portfolio(spark, apps):
    updates = lms_rows(spark, [dict(loan_id=f"L{i}", application_id=i, days_past_due=late, disbursement_date=date)
                               for i, _, _, _, _, late, date, _ in LOANS])
    return loan_portfolio(apps, updates, dt.datetime(2024, 6, 1))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_monthly_cohorts(apps):
    assert rows(analytics.monthly_cohorts(apps)) == {
        ("2024-01", "solar_pv", 5, 82000.0, 16400.0, 0.8), ("2024-02", "solar_pv", 1, 20000.0, 20000.0, 0.5),
        ("2024-01", HEAT, 1, None, None, 1.0), ("2024-02", HEAT, 1, 35.0, 35.0, 1.0), (None, "solar_pv", 2, 30100.0, 15050.0, 1.0)}


def test_risk_watchlist_leaves_out_both_boundaries(portfolio):
    """B has a score of exactly 680 and J a ratio of exactly 0.35."""
    assert {(r.application_id, r.loan_to_income_ratio) for r in analytics.risk_watchlist(portfolio).collect()} == {("A", 0.5), ("E", 0.5)}


def test_installer_delinquency(portfolio):
    assert rows(analytics.installer_delinquency(portfolio)) == {("P1", 3, 0.6667), ("P2", 2, 0.5), ("P4", 1, 1.0), ("P5", 2, 0.5)}


def test_cohort_delinquency(portfolio):
    assert rows(analytics.cohort_delinquency(portfolio)) == {("2024-01", 4, 0.25, 0.0, 0.0), ("2024-02", 3, 0.6667, 0.3333, 0.3333)}


def test_installer_ranking_with_ties_and_unknown_amounts(portfolio):
    assert rows(analytics.installer_ranking(portfolio)) == {
        ("P1", "solar_pv", 35000.0, 1), ("P2", "solar_pv", 30000.0, 2), ("P4", "solar_pv", 30000.0, 2), ("P5", "solar_pv", 100.0, 4),
        ("P5", HEAT, 35.0, 1), ("P2", HEAT, None, 2)}
