"""Corrected export files replace their earlier rows, and the portfolio follows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanflow.plans import file_reload
from loanflow.plans.batch_job import quality_outputs
from loanflow.session import work_dir

AS_OF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
APPS = "application_id,customer_email,installation_type,loan_amount_eur,credit_score,postal_code,status"
UPDATES = "loan_id,application_id,disbursement_date,current_balance_eur,days_past_due"


def lines_of(spark, files):
    """Lines of made-up export files: file name -> data lines; names with "u" are servicing updates."""
    rows = [("lms_updates" if "u" in name else "applications", name, n, line)
            for name, data in files.items() for n, line in enumerate([UPDATES if "u" in name else APPS, *data], start=1)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, line string")


def app(key, amount=1000, status="approved"):
    return f"{key},a@example.org,solar_pv,{amount},700,01067,{status}"


FIRST = {"a1.csv": [app("A"), app("B"), app("C")], "a2.csv": [app("A"), app("D"), app("F")],
         "u1.csv": ["L1,A,2024-01-01,900,0", "L2,B,2024-01-01,500,0"], "u2.csv": ["L2,D,2024-02-01,400,0"]}
# B is declined now and C is gone; the loan id L2 of D is no longer a repeated one.
CORRECTED = {"a1.csv": [app("A"), app("B", status="declined")], "u1.csv": ["L1,A,2024-01-01,800,40"], "u3.csv": []}


def portfolio(spark, root):
    return {(r.file_name, r.line_no): r.asDict() for r in file_reload.read_portfolio(spark, root).collect()}


def rebuilt(spark, files):
    return {(r.file_name, r.line_no): r.asDict()
            for r in quality_outputs(lines_of(spark, files), AS_OF)["loan_portfolio"].collect()}


def test_portfolio_follows_corrected_files(spark, monkeypatch):
    root = work_dir(spark, "reload-test")
    assert file_reload.read_portfolio(spark, root) is None

    def stop(*_):
        raise InterruptedError

    for number, files in enumerate((FIRST, CORRECTED), start=1):
        with monkeypatch.context() as m:  # a delivery that stops before it counts
            m.setattr(file_reload, "replace_ids", stop)
            with pytest.raises(InterruptedError):
                file_reload.apply_delivery(spark, root, number, lines_of(spark, files), AS_OF, buckets=4)
        assert file_reload.apply_delivery(spark, root, number, lines_of(spark, files), AS_OF, buckets=4)
        got, want = portfolio(spark, root), rebuilt(spark, FIRST if number == 1 else FIRST | CORRECTED)
        assert got == {k: {c: want[k][c] for c in got[k]} for k in want}
    changes = {(r.file_name, r.line_no): tuple(r)[2:] for r in file_reload.portfolio_changes(spark, root, 2).collect()}
    assert changes == {("a1.csv", 2): ("changed", 900, 800), ("a1.csv", 3): ("removed", 500, None),
                       ("a1.csv", 4): ("removed", 1000, None), ("a2.csv", 2): ("changed", 900, 800),
                       ("a2.csv", 3): ("changed", 400, 400)}
    assert not file_reload.apply_delivery(spark, root, 2, lines_of(spark, FIRST), AS_OF)
    assert file_reload.apply_delivery(spark, root, 3, lines_of(spark, CORRECTED), AS_OF)
    assert file_reload.portfolio_changes(spark, root, 3).count() == 0
    assert file_reload.portfolio_changes(spark, root, 1).filter(F.col("change") == "added").count() == 6
