"""Jobs that line records up in time, against row-by-row computations."""

import datetime as dt
import random

from loanflow.operators.in_force import application_in_force
from loanflow.plans.concurrent_arrears import concurrent_arrears
from tests.helpers import T0, app_rows, lms_rows

NAN = float("nan")


def hours(n):
    return None if n is None else T0 + dt.timedelta(hours=n)


def test_record_in_force_with_a_hot_id(spark):
    rng = random.Random(4)
    pick = lambda: rng.choice(["HOT", "HOT", "HOT", None, f"A{rng.randrange(30)}"])
    apps = [dict(application_id=pick(), updated_at=hours(rng.randrange(60)), status=str(i), loan_amount_eur=rng.choice([5.0, 9.0, None, NAN]))
            for i in range(200)]
    apps = [dict(a, row_seq=i) for i, a in enumerate(apps)]
    apps += apps[:20]
    updates = [dict(application_id=pick(), updated_at=hours(rng.choice([None, *range(-5, 70)])), current_balance_eur=rng.choice([4.0, 7.0, None, NAN]))
               for _ in range(400)]
    updates += [dict(updates[3], row_seq=4)]
    want = []
    for i, u in enumerate(updates, 1):
        known = [a for a in apps if a["application_id"] == u["application_id"] and u["updated_at"] and a["updated_at"] <= u["updated_at"]]
        last = max(known, key=lambda a: (a["updated_at"], a["row_seq"]), default={})
        amount, balance = last.get("loan_amount_eur"), u["current_balance_eur"]
        want.append((u.get("row_seq", i), last.get("row_seq"), last.get("status"), bool(amount and balance and balance > amount)))
    found = application_in_force(lms_rows(spark, updates), app_rows(spark, apps))
    got = [(r.row_seq, r.application_row_seq, r.status, r.balance_exceeds_amount) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def plain_overlaps(spells, horizon):
    """Loans in arrears hour by hour; the last hour stands for all time after it."""
    found = []
    for customer in sorted({c for c, *_ in spells}):
        at = [{loan for c, loan, s, e in spells if c == customer and s <= h and (e is None or h < e)} for h in range(horizon)]
        h = 0
        while h < horizon:
            begin = h
            while h < horizon and len(at[h]) >= 2:
                h += 1
            if h > begin:
                found.append((customer, hours(begin), hours(h) if h < horizon else None, len(set().union(*at[begin:h])),
                              max(map(len, at[begin:h]))))
            h += 1
    return found


def test_overlapping_arrears_match_hour_by_hour(spark):
    rng, spells = random.Random(6), []
    for loan in range(90):
        customer, now = ("HOT" if loan % 3 == 0 else f"C{loan % 20}"), rng.randrange(30)
        while now < 95:
            end = now + rng.choice([0, 1, 2, 3, 40])
            end = None if rng.random() < 0.05 else min(end, 98)
            spells.append((customer, loan, now, end))
            if end is None:
                break
            now = end + rng.randrange(0 if end > now else 1, 40)
    episodes = spark.createDataFrame([(f"L{n}", f"A{n}", hours(s), hours(e)) for _, n, s, e in spells] + [("L", None, hours(1), None)],
                                     "loan_id string, application_id string, started_at timestamp, cured_at timestamp")
    customers = spark.createDataFrame(sorted({(f"A{n}", c) for c, n, *_ in spells}), "application_id string, customer_key string")
    want = plain_overlaps(spells, 100)
    assert sorted(tuple(r) for r in concurrent_arrears(episodes, customers).collect()) == want and len(want) > 20
    assert concurrent_arrears(episodes.limit(0), customers).count() == 0
