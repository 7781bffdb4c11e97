import datetime as dt

from pyspark.sql import functions as F

from loanflow.functions.columns import (
    delinquency_bucket,
    half_up_fraction,
    normalize_email,
    risk_category,
    strict_iso_date,
    strip,
    zoned_year_month,
)


def one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_strip_removes_unicode_whitespace(spark):
    df = one_col(spark, ["  a b \t", " x ", None, "\t", "y"], "string")
    assert [r[0] for r in df.select(strip("v")).collect()] == ["a b", "x", None, "", "y"]
    assert df.select(normalize_email(F.lit(" Mixed@Example.ORG\t"))).first()[0] == "mixed@example.org"


def test_risk_category_bands_and_edges(spark):
    scores = [None, float("nan"), 299.0, 300.0, 649.0, 650.0, 699.0, 700.0, 749.0, 750.0, 850.0, 851.0, 950.0]
    got = [r[0] for r in one_col(spark, scores, "double").select(risk_category("v")).collect()]
    assert got == ["Unknown", "Unknown", "Poor", "Poor", "Poor", "Fair", "Fair", "Good", "Good",
                   "Excellent", "Excellent", "Excellent", "Excellent"]


def test_delinquency_bucket_edges(spark):
    days = [None, float("nan"), -5.0, 0.0, 1.0, 30.0, 31.0, 60.0, 61.0, 90.0, 91.0, 150.0]
    got = [r[0] for r in one_col(spark, days, "double").select(delinquency_bucket("v")).collect()]
    assert got == ["Current", "Current", "Current", "Current", "Late", "Late", "Delinquent", "Delinquent",
                   "Delinquent", "Delinquent", "Default", "Default"]


def test_strict_iso_date(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-2-3", " 2024-01-01", "2024-01-01T00:00:00", "01.02.2024",
             "TBD", None, "２０２４-01-01", "2024/01/01"]
    got = [r[0] for r in one_col(spark, texts, "string").select(strict_iso_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 9


def test_half_up_fraction_is_exact(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (1, 20000)], "n long, d long")
    got = [r[0] for r in df.select(half_up_fraction(F.col("n"), F.col("d"), 4)).collect()]
    assert got == [0.0713, 0.125, 0.3333, 0.6667, 0.0, None, 0.0001]
    pct = spark.createDataFrame([(199, 22)], "rows long, bad long").select(
        half_up_fraction(F.col("rows") - F.col("bad"), F.col("rows"), 2, scale=100)).first()[0]
    assert pct == 88.94


def test_months_read_in_berlin():
    assert zoned_year_month(dt.datetime(2025, 9, 30, 22, 30, tzinfo=dt.timezone.utc)) == (2025, 10)
    assert zoned_year_month(dt.datetime(2025, 10, 1, 0, 0, tzinfo=dt.timezone.utc)) == (2025, 10)
