"""Month ends, time to default, failure rises and repaired links against hand-computed or row-by-row answers."""

import datetime as dt
import math
import random

import pytest

from loanflow.functions.flags import APPLICATION_RULES
from loanflow.operators.link_repair import repaired_links
from loanflow.operators.validation import validate_applications
from loanflow.plans.failure_rises import partner_failure_rises
from loanflow.plans.outcomes import month_end_arrears, time_to_default
from loanflow.sources.tables import read_applications, read_servicing
from tests.helpers import app_rows, lms_rows

NAN = float("nan")


def day(month, day=15):
    return dt.datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, day)


def test_month_ends_by_hand(spark):
    rows = [dict(loan_id="A", updated_at=day(1), days_past_due=0.0, current_balance_eur=100.0),
            dict(loan_id="A", updated_at=day(1, 20), days_past_due=10.0, current_balance_eur=90.0),
            dict(loan_id="A", updated_at=day(4), days_past_due=95.0, current_balance_eur=NAN),
            dict(loan_id="B", updated_at=day(2), days_past_due=NAN, current_balance_eur=None),
            dict(loan_id="B", application_id=None, updated_at=day(2), days_past_due=5.0, current_balance_eur=7.0),
            dict(loan_id=None, updated_at=day(9)), dict(loan_id="A", updated_at=None)]
    assert sorted(map(tuple, month_end_arrears(lms_rows(spark, rows)).collect())) == [
        ("2024-01", "Late", 1, 90.0), ("2024-02", "Current", 1, None), ("2024-02", "Late", 2, 97.0),
        ("2024-03", "Current", 1, None), ("2024-03", "Late", 2, 97.0),
        ("2024-04", "Current", 1, None), ("2024-04", "Default", 1, None), ("2024-04", "Late", 1, 7.0)]
    assert month_end_arrears(lms_rows(spark, rows[-1:])).count() == 0


def test_month_ends_match_loan_by_loan(spark, sf0001):
    updates = read_servicing(spark, sf0001)
    rows = [r for r in updates.filter("loan_id is not null and updated_at is not null").collect()]
    months = [r.updated_at.year * 12 + r.updated_at.month - 1 for r in rows]
    want = {}
    for month in range(min(months), max(months) + 1):
        last = {}
        for r, own in zip(rows, months):
            key = (r.loan_id, r.application_id)
            if own <= month and (key not in last or (r.updated_at, r.row_seq) > (last[key].updated_at, last[key].row_seq)):
                last[key] = r
        for r in last.values():
            late = 0 if r.days_past_due is None or math.isnan(r.days_past_due) else r.days_past_due
            bucket = "Current" if late <= 0 else "Late" if late <= 30 else "Delinquent" if late <= 90 else "Default"
            cell = want.setdefault((f"{month // 12}-{month % 12 + 1:02d}", bucket), [0, None])
            cell[0] += 1
            if r.current_balance_eur is not None and not math.isnan(r.current_balance_eur):
                cell[1] = (cell[1] or 0) + r.current_balance_eur
    found = {(r.report_month, r.delinquency_bucket): [r.loans, r.balance_eur] for r in month_end_arrears(updates).collect()}
    assert found == want


def test_survival_by_hand_with_ties_and_open_loans(spark):
    """Five good loans: one defaults after 1 month; of four left, one defaults and one is last seen after 2; two run on."""
    apps = app_rows(spark, [dict(application_id="G", credit_score=300.0), dict(application_id="G", credit_score=720.0)])

    def loan(name, *seen, app="G"):
        return [dict(loan_id=name, application_id=app, disbursement_date="2024-01-20", updated_at=day(1 + m), days_past_due=d) for m, d in seen]

    rows = [*loan("a", (0, 0.0), (1, 91.0), (2, 0.0)), *loan("b", (2, 200.0), (3, 95.0)), *loan("c", (1, 90.0), (2, NAN)),
            *loan("d", (5, 0.0)), *loan("e", (3, 0.0), (5, 30.0)), *loan("f", (4, 99.0), app="none"), *loan("g", (1, 0.0), app=None),
            dict(loan_id="h", application_id="G", disbursement_date="20.01.2024", updated_at=day(3), days_past_due=99.0),
            dict(loan_id="i", application_id="G", disbursement_date="2024-05-01", updated_at=day(3), days_past_due=99.0)]
    found = {tuple(r)[:5]: r.surviving_share for r in time_to_default(lms_rows(spark, rows), apps).collect()}
    assert found == pytest.approx({("Good", 1, 5, 1, 0): 0.8, ("Good", 2, 4, 1, 1): 0.6, ("Good", 5, 2, 0, 2): 0.6,
                                   ("Unknown", 1, 2, 0, 1): 1.0, ("Unknown", 4, 1, 1, 0): 0.0})


def test_planted_rise_is_found_and_steady_partners_are_silent(spark):
    rows = []
    for month in range(1, 13):
        for i in range(40):
            when = dict(application_date=day(month).date())
            rows.append(dict(when, application_id=f"r{month}-{i}", installer_partner_id="RISE", loan_amount_eur=-1.0 if i < (2 if month < 8 else 12) else 5.0))
            rows.append(dict(when, application_id=f"s{month}-{i}", installer_partner_id="STEADY", loan_amount_eur=-1.0 if i < 5 - month % 2 else 5.0))
            rows.append(dict(when, application_id=f"f{month}-{i}", installer_partner_id="FALL", loan_amount_eur=-1.0 if i < 30 - 2 * month else 5.0))
    found = {r.installer_partner_id: r for r in partner_failure_rises(validate_applications(app_rows(spark, rows))).collect()}
    rise = found["RISE"]
    log = lambda k, n: sum(x * math.log(x / n) for x in (k, n - k) if x)
    assert (rise.issue_type, rise.rise_month, rise.rate_before, rise.rate_after, rise.alert) == ("negative_loan_amount", "2024-08", 0.05, 0.3, True)
    assert rise.score == pytest.approx(2 * (log(14, 280) + log(60, 200) - log(74, 480)))
    assert set(found) == {"RISE", "STEADY"} and not found["STEADY"].alert


def test_rises_match_all_splits(spark, sf0001):
    flagged = validate_applications(read_applications(spark, sf0001))
    counts = {}
    for r in flagged.filter("installer_partner_id is not null and application_date is not null").collect():
        for rule in APPLICATION_RULES:
            cell = counts.setdefault((r.installer_partner_id, rule), {}).setdefault(f"{r.application_date:%Y-%m}", [0, 0])
            cell[0] += 1
            cell[1] += f'"{rule}"' in r.data_quality_flags
    log = lambda n, k: sum(x * math.log(x / n) for x in (k, n - k) if x)
    want = {}
    for key, months in counts.items():
        splits = []
        for month in sorted(months)[1:]:
            a, b = ([sum(c[i] for m, c in months.items() if (m < month) == early) for i in (0, 1)] for early in (True, False))
            if b[1] * a[0] > a[1] * b[0]:
                splits.append((2 * (log(*a) + log(*b) - log(a[0] + b[0], a[1] + b[1])), month))
        if splits:
            want[key] = next(m for s, m in splits if s >= max(splits)[0] - 1e-6)
    assert {(r.installer_partner_id, r.issue_type): r.rise_month for r in partner_failure_rises(flagged).collect()} == want


def test_links_by_text_then_by_loan(spark):
    apps = app_rows(spark, [dict(application_id=x) for x in ("APP1", "APP2", "app2", "APP3", None)])
    rows = [("L1", "APP1"), ("L1", " app1\t"), ("L1", None), ("L2", "App2"), ("L3", "gone"), ("L4", "APP1"), ("L4", "APP3"), ("L4", "gone"),
            (None, None), (None, "APP3")]
    updates = lms_rows(spark, [dict(loan_id=loan, application_id=app) for loan, app in rows])
    found = repaired_links(updates.unionByName(updates.limit(3)), apps).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in found) == [
        (2, "id_text", 1, "APP1"), (3, "loan_id", 1, "APP1"), (4, "id_text", 2, None), (5, None, 0, None), (8, "loan_id", 2, None), (9, None, 0, None)]
