"""Shared helpers: build small frames and compare results as multisets."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from loanflow.sources.tables import APPLICATION_COLUMNS, SERVICING_COLUMNS

APP_SCHEMA = ("row_seq bigint, application_id string, customer_email string, installer_partner_id string, "
              "installation_type string, system_size_kwp double, loan_amount_eur double, loan_term_months int, "
              "application_date date, credit_score double, annual_income_eur double, postal_code string, "
              "status string, updated_at timestamp, source_file string")
LMS_SCHEMA = ("row_seq bigint, loan_id string, application_id string, disbursement_date string, "
              "current_balance_eur double, days_past_due double, payment_status string, "
              "last_payment_date date, next_payment_due date, updated_at timestamp, source_file string")
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def app_rows(spark, rows):
    """Application rows from dicts; unspecified fields get clean defaults."""
    base = dict(application_id=None, customer_email="a@example.org", installer_partner_id="INST_0001",
                installation_type="solar_pv", system_size_kwp=5.0, loan_amount_eur=10000.0, loan_term_months=120,
                application_date=dt.date(2024, 1, 1), credit_score=700.0, annual_income_eur=50000.0,
                postal_code="01067", status="approved", updated_at=T0, source_file="f1.csv")
    data = []
    for i, r in enumerate(rows, start=1):
        full = {**base, "row_seq": i, **r}
        data.append(tuple(full[c] for c in APPLICATION_COLUMNS))
    return spark.createDataFrame(data, APP_SCHEMA)


def lms_rows(spark, rows):
    base = dict(loan_id="LN1", application_id="APP1", disbursement_date="2024-02-01", current_balance_eur=1000.0,
                days_past_due=0.0, payment_status="current", last_payment_date=None, next_payment_due=None,
                updated_at=T0, source_file="u1.csv")
    data = []
    for i, r in enumerate(rows, start=1):
        full = {**base, "row_seq": i, **r}
        data.append(tuple(full[c] for c in SERVICING_COLUMNS))
    return spark.createDataFrame(data, LMS_SCHEMA)


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else (int(v) if v.is_integer() else round(v, 9))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if pd.isna(v):
            return None
        t = pd.Timestamp(v)
        t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
        return t.isoformat()
    if isinstance(v, np.datetime64):
        return _cell(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return _cell(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_cell(x) for x in v])
    if isinstance(v, dict):
        return str({k: _cell(x) for k, x in v.items()})
    return v


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = pd.Series([str(_cell(v)) for v in out[c].astype(object)], index=out.index, dtype=object)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame):
    assert list(left.columns) == list(right.columns)
    a, b = normalized(left), normalized(right)
    assert len(a) == len(b)
    pd.testing.assert_frame_equal(a, b)
