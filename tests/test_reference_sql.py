"""Spark jobs against the DuckDB reference SQL on the shared test tables."""

import os

import duckdb
import pytest

from loanflow.plans import runners
from loanflow.plans.sql import available, reference_sql
from tests.helpers import assert_same_rows

TABLES = ("loan_applications", "servicing_updates", "installers", "feed_lines", "partner_quality_terms")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = getattr(runners, name)(spark, folder).toPandas()
    want = con.execute(reference_sql(name)).df()
    assert_same_rows(got, want)
