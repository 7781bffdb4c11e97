"""Customers of any period from stored daily summaries, against exact counts."""

import datetime as dt

from loanflow.operators.period_customers import customers_by_period, store_summaries, stored_summaries
from loanflow.sources.tables import read_applications


def test_periods_from_stored_days(spark, sf001, tmp_path):
    apps, folder = read_applications(spark, sf001), str(tmp_path / "days")
    for batch in (0, 1, 2, 1):  # the second batch is delivered again
        store_summaries(apps.filter(f"row_seq % 3 = {batch}"), folder, batch)
    found = {(r.period_end, r.period_days): (r.applications, r.approx_customers)
             for r in customers_by_period(stored_summaries(spark, folder), (1, 7, 30, 365)).collect()}
    days = {}
    for day, email in apps.filter("application_date is not null").select("application_date", "customer_email").collect():
        days.setdefault(day, []).append((email or "").strip().lower())
    assert set(found) == {(d, p) for d in days for p in (1, 7, 30, 365)}
    for (end, period), (applications, customers) in found.items():
        own = [e for i in range(period) for e in days.get(end - dt.timedelta(days=i), [])]
        exact = len(set(own) - {"", "nan"})
        assert applications == len(own)
        assert abs(customers - exact) <= (2 if exact < 40 else 0.05 * exact)
