"""E-mail corrections against a comparison of all pairs. All addresses are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from loanflow.operators.email_repair import email_corrections, remainders
from loanflow.sources.tables import read_applications
from tests.helpers import app_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def plain_corrections(rows):
    broken, valid = {}, set()
    for email, code in rows:
        email, code = (email or "").strip(), (code or "").strip()
        if not re.fullmatch("[0-9]{5}", code) or email.lower() in ("", "nan"):
            continue
        if re.fullmatch(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", email):
            valid.add((email.lower(), code))
        else:
            broken[email.lower(), code] = broken.get((email.lower(), code), 0) + 1
    return sorted((b, code, v, d, n) for (b, code), n in broken.items() for v, c in valid
                  if c == code and 1 <= (d := edit_distance(b, v)) <= 2)


def test_remainders_hold_every_deletion(spark):
    found = spark.createDataFrame([("aéca",), ("x",), ("",)], "t string").select(remainders(F.col("t"), 2)).collect()
    assert [sorted(r[0]) for r in found] == [sorted({"aéca", "éca", "aca", "aéa", "aéc", "ca", "éa", "éc", "aa", "ac", "aé"}), ["", "x"], [""]]


def test_made_up_typos_match_all_pairs(spark):
    rng = random.Random(2)
    names = [f"{rng.choice('abc')}{rng.choice('xyü')}{rng.randrange(30)}@mail.example" for _ in range(120)]

    def typo(text):
        at = rng.randrange(len(text))
        return text[:at] + rng.choice(["", "@", ",", "ü", text[at] * 2]) + text[at + 1:]

    rows = [(rng.choice([x, x.upper(), f" {x}\t", typo(x), typo(typo(x))]), rng.choice(["01067", "01067", " 10115", "1011", None]))
            for x in names for _ in range(3)] + [(None, "01067"), ("NaN", "01067"), ("@", "01067"), ("a" * 200 + "@x", "01067")]
    apps = app_rows(spark, [dict(customer_email=e, postal_code=p) for e, p in rows])
    want = plain_corrections(rows)
    assert sorted(tuple(r) for r in email_corrections(apps).collect()) == want and len(want) > 100


def test_delivered_emails_match_all_pairs(spark, sf001):
    apps = read_applications(spark, sf001)
    rows = [tuple(r) for r in apps.select("customer_email", "postal_code").collect()]
    want = plain_corrections(rows)
    assert sorted(tuple(r) for r in email_corrections(apps).collect()) == want and want


def test_remainders_are_shuffled(spark, tmp_path, capsys):
    """A small file of e-mails becomes very many remainders, too many to send to every task."""
    app_rows(spark, [dict(customer_email="anna@example.org"), dict(customer_email="anna@example,org")]).write.parquet(str(tmp_path / "apps"))
    email_corrections(spark.read.parquet(str(tmp_path / "apps"))).explain()
    assert re.search(r"SortMergeJoin \[postal_code#\d+, rest#\d+L\]", capsys.readouterr().out)
