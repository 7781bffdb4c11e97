"""Application versions against a row-by-row computation."""

import datetime as dt

from loanflow.plans.history import CONTENT_COLUMNS, application_history
from loanflow.sources.tables import read_applications
from tests.helpers import T0, _cell, app_rows


def test_versions_of_a_changed_application(spark):
    days = [T0 + dt.timedelta(days=d) for d in range(4)]
    apps = app_rows(spark, [
        dict(application_id="A", updated_at=days[2], status="declined", credit_score=None),
        dict(application_id="A", updated_at=days[0], credit_score=float("nan")),
        dict(application_id="A", updated_at=days[1], credit_score=None),
        dict(application_id="A", updated_at=days[3], status="declined", loan_amount_eur=1.0, credit_score=None),
        dict(application_id="A", updated_at=days[3], status="pending", credit_score=None),
        dict(application_id=None)])
    got = [(r.version_no, r.row_seq, r.valid_from, r.valid_to, r.changed_columns)
           for r in application_history(apps).orderBy("version_no").collect()]
    assert got == [(1, 2, days[0], days[2], []), (2, 1, days[2], days[3], ["status"]), (3, 5, days[3], None, ["status"])]


def test_history_matches_row_by_row(spark, sf0001):
    apps = read_applications(spark, sf0001)
    got = {(r.application_id, r.version_no): (r.row_seq, tuple(r.changed_columns), r.valid_to)
           for r in application_history(apps).collect()}
    last = {}
    for r in sorted(apps.where("application_id is not null").collect(), key=lambda r: r.row_seq):
        last[r.application_id, r.updated_at] = r
    want, previous = {}, {}
    for (key, at), r in sorted(last.items()):
        content = [_cell(r[c]) for c in CONTENT_COLUMNS]
        no, before = previous.get(key, (0, None))
        changed = tuple(c for c, a, b in zip(CONTENT_COLUMNS, content, before or content) if a != b)
        if before and not changed:
            continue
        if before:
            want[key, no] = want[key, no][:2] + (at,)
        want[key, no + 1] = (r.row_seq, changed, None)
        previous[key] = (no + 1, content)
    assert got == want
