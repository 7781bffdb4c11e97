import datetime as dt
import json

from pyspark.sql import functions as F

from loanflow.functions.flags import APPLICATION_RULES
from loanflow.operators.portfolio import build_portfolio, cleaned_applications, latest_lms_update, loan_portfolio
from loanflow.operators.quality import problematic_ids, quality_report, rule_counts
from loanflow.operators.validation import validate_applications, validate_lms
from tests.helpers import app_rows, lms_rows

AS_OF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def flags_of(df, col="data_quality_flags"):
    return [set(json.loads(r[0])) for r in df.orderBy("row_seq").select(col).collect()]


def test_application_rules_one_flag_each(spark):
    apps = app_rows(spark, [
        dict(application_id="APP1"),
        dict(application_id="APP1"),
        dict(application_id=None),
        dict(application_id="APP3", loan_amount_eur=-500.0),
        dict(application_id="APP4", credit_score=999.0),
        dict(application_id="APP5", postal_code="123"),
        dict(application_id="APP6", customer_email="bad,email@example.org"),
        dict(application_id="APP7", installation_type="wind_turbine"),
        dict(application_id="APP8", system_size_kwp=0.0),
        dict(application_id="APP9", customer_email=" nan "),
    ])
    assert flags_of(validate_applications(apps)) == [
        set(), {"id_duplicate"}, {"id_missing"}, {"negative_loan_amount"}, {"credit_score_out_of_range"},
        {"invalid_postal_code"}, {"invalid_email_format"}, {"invalid_installation_type"},
        {"invalid_system_size"}, {"email_missing"}]


def test_null_and_nan_handling(spark):
    apps = app_rows(spark, [
        dict(application_id="A", loan_amount_eur=None, system_size_kwp=None, credit_score=float("nan")),
        dict(application_id="B", loan_amount_eur=0.0, postal_code=None, installation_type=None),
        dict(application_id="C", postal_code=" 01067\t", customer_email="\tUser@Example.ORG "),
        dict(application_id="D", postal_code="０１０６７", customer_email="us\ter@example.org"),
        dict(application_id="E", credit_score=300.0, customer_email=None),
        dict(application_id="F", credit_score=850.0, customer_email="ü@example.org"),
    ])
    assert flags_of(validate_applications(apps)) == [
        {"credit_score_out_of_range"},
        {"negative_loan_amount", "invalid_postal_code", "invalid_installation_type"},
        set(),
        {"invalid_postal_code", "invalid_email_format"},
        {"email_missing"},
        {"invalid_email_format"},
    ]


def test_repeated_ids_nulls_and_copies(spark):
    # The second and third rows are identical copies (same row_seq); one of them counts as first.
    apps = app_rows(spark, [dict(application_id=None), dict(application_id=None)]).unionByName(
        app_rows(spark, [dict(row_seq=5, application_id="X"), dict(row_seq=5, application_id="X")]))
    flags = [set(json.loads(r[0])) for r in validate_applications(apps).orderBy("row_seq")
             .select("data_quality_flags").collect()]
    assert flags[:2] == [{"id_missing"}, {"id_missing", "id_duplicate"}]
    assert sorted(map(sorted, flags[2:])) == [[], ["id_duplicate"]]


def test_lms_rules(spark):
    apps = app_rows(spark, [dict(application_id="APP1", loan_amount_eur=10000.0),
                            dict(application_id="APP2", loan_amount_eur=16000.0),
                            dict(application_id="APP2", loan_amount_eur=20000.0)])
    ups = lms_rows(spark, [
        dict(loan_id="LN1", application_id="APP1", current_balance_eur=5000.0),
        dict(loan_id="LN1", application_id="APP_UNKNOWN"),
        dict(loan_id="LN2", application_id="APP1", current_balance_eur=999999.0),
        dict(loan_id="LN3", application_id="APP2", current_balance_eur=19226.0),
        dict(loan_id=None, application_id=None, current_balance_eur=float("nan")),
        dict(loan_id=None, application_id="APP1", current_balance_eur=None, disbursement_date="not-a-date"),
    ])
    out = validate_lms(ups, apps).orderBy("row_seq")
    assert flags_of(out, "lms_quality_flags") == [
        set(), {"duplicate_loan_id", "unlinked_application"}, {"balance_exceeds_original"}, set(),
        {"unlinked_application"}, {"duplicate_loan_id"}]
    assert [r[0] for r in out.select("disbursement_date").collect()][-1] is None


def test_enrichment(spark):
    apps = app_rows(spark, [dict(application_id="A", customer_email="  Test@Example.COM ",
                                 loan_amount_eur=15000.0, annual_income_eur=60000.0),
                            dict(application_id="B", annual_income_eur=0.0),
                            dict(application_id="C", annual_income_eur=float("nan"))])
    rows = cleaned_applications(validate_applications(apps), AS_OF).orderBy("row_seq").collect()
    assert rows[0]["customer_email"] == "test@example.com"
    assert rows[0]["loan_to_income_ratio"] == 0.25
    assert rows[1]["loan_to_income_ratio"] is None and rows[2]["loan_to_income_ratio"] is None
    assert {r["processed_at"] for r in rows} == {AS_OF.replace(tzinfo=None)}


def test_latest_update_undated_wins_then_row_seq(spark):
    ups = lms_rows(spark, [
        dict(application_id="A", disbursement_date="2024-03-01"),
        dict(application_id="A", disbursement_date=None),
        dict(application_id="A", disbursement_date="2024-05-01"),
        dict(application_id="B", disbursement_date="2024-03-01"),
        dict(application_id="B", disbursement_date="2024-03-01"),
        dict(application_id=None, disbursement_date="2024-01-01"),
    ])
    got = {r["application_id"]: r["row_seq"] for r in latest_lms_update(ups).collect()}
    assert got == {"A": 2, "B": 5, None: 6}


def test_portfolio_rows_and_derivations(spark):
    apps = app_rows(spark, [dict(application_id="A", loan_amount_eur=5000.0),
                            dict(application_id="A", loan_amount_eur=6000.0),
                            dict(application_id="B", status="declined"),
                            dict(application_id="C", loan_amount_eur=7000.0),
                            dict(application_id=None, status="approved")])
    ups = lms_rows(spark, [
        dict(application_id="A", disbursement_date="2025-09-15", current_balance_eur=4000.0, days_past_due=45.0),
        dict(application_id="B", disbursement_date="2024-01-01"),
        dict(application_id=None, loan_id="LN9", disbursement_date="2024-12-31", current_balance_eur=None,
             days_past_due=91.0)])
    port = loan_portfolio(apps, ups, AS_OF)
    assert port.count() == 4
    rows = {(r["row_seq"]): r for r in port.collect()}
    assert rows[1]["delinquency_bucket"] == "Delinquent" and rows[1]["months_since_disbursement"] == 1
    assert rows[1]["estimated_remaining_balance"] == 4000.0
    assert rows[4]["loan_id"] is None and rows[4]["estimated_remaining_balance"] == 7000.0
    assert rows[4]["delinquency_bucket"] == "Current"
    assert rows[5]["loan_id"] == "LN9" and rows[5]["delinquency_bucket"] == "Default"
    assert rows[5]["estimated_remaining_balance"] == 10000.0 and rows[5]["months_since_disbursement"] == 10
    assert "row_seq_lms" in port.columns and "updated_at_lms" in port.columns


def test_report_counts_distinct_ids_and_nulls(spark):
    apps = app_rows(spark, [dict(application_id="A", credit_score=None),
                            dict(application_id="A", postal_code="1"),
                            dict(application_id=None),
                            dict(application_id="B")])
    report = quality_report(validate_applications(apps)).first()
    m = report["summary_metrics"]
    assert (m["total_records_processed"], m["total_problematic_records"]) == (4, 2)
    assert m["overall_health_percentage"] == 50.0
    assert report["problematic_application_ids"] == [None, "A"]
    assert [(f["issue_type"], f["failure_count"]) for f in report["failures_by_type"]] == [
        ("credit_score_out_of_range", 1), ("id_duplicate", 1), ("id_missing", 1), ("invalid_postal_code", 1)]


def test_report_empty_and_clean_input(spark):
    clean = validate_applications(app_rows(spark, [dict(application_id="A"), dict(application_id="B")]))
    r = quality_report(clean).first()
    assert r["summary_metrics"]["overall_health_percentage"] == 100.0
    assert r["failures_by_type"] == [] and r["problematic_application_ids"] == []
    empty = clean.filter(F.lit(False))
    r = quality_report(empty).first()
    assert r["summary_metrics"]["total_records_processed"] == 0
    assert r["summary_metrics"]["overall_health_percentage"] is None
    assert rule_counts(empty, "data_quality_flags", APPLICATION_RULES).count() == 0
    assert problematic_ids(empty, "data_quality_flags", "application_id").count() == 0


def test_results_survive_repartitioning(spark, sf0001):
    from loanflow.sources.tables import read_applications, read_servicing
    apps = read_applications(spark, sf0001)
    ups = read_servicing(spark, sf0001)
    a = loan_portfolio(apps, ups, AS_OF).select("row_seq", "data_quality_flags", "lms_quality_flags", "loan_id")
    b = loan_portfolio(apps.repartition(7), ups.repartition(5), AS_OF).select(
        "row_seq", "data_quality_flags", "lms_quality_flags", "loan_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_portfolio_one_row_per_approved_row(spark, odd):
    from loanflow.sources.tables import read_applications, read_servicing
    apps = read_applications(spark, odd)
    port = build_portfolio(cleaned_applications(validate_applications(apps), AS_OF),
                           validate_lms(read_servicing(spark, odd), apps), AS_OF)
    assert port.count() == apps.filter(F.col("status") == "approved").count()
