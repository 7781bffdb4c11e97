"""Approximate, sampled, graph and model jobs against brute force on small data."""

import math

import pandas as pd
from pyspark.sql import functions as F

from loanflow.functions.columns import usable_email
from loanflow.operators import sketches
from loanflow.operators.identity import resolve_customers
from loanflow.operators.models import anomaly_scores, default_propensity
from loanflow.operators.validation import validate_applications
from loanflow.plans.audits import late_rows
from loanflow.sources.tables import read_applications, read_servicing


def test_approx_distinct_customers_within_tolerance(spark, sf001):
    apps = read_applications(spark, sf001)
    got = {r[0]: r[2] for r in sketches.approx_distinct_customers(apps).collect()}
    exact = {r[0]: r[1] for r in apps.groupBy("installer_partner_id")
             .agg(F.count_distinct(usable_email("customer_email"))).collect()}
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[k] - n) <= allowed


def test_quantiles_are_group_values_near_the_rank(spark, sf001):
    apps = read_applications(spark, sf001)
    pdf = apps.select("installation_type", "loan_amount_eur").toPandas()
    pdf = pdf[pdf.loan_amount_eur.notna()]
    for row in sketches.approx_amount_quantiles(apps).collect():
        vals = pdf[pdf.installation_type.eq(row["installation_type"]) if row["installation_type"] is not None
                   else pdf.installation_type.isna()].loan_amount_eur.sort_values().tolist()
        n = len(vals)
        assert row["amounts"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_postal_codes_exact(spark, sf001):
    apps = read_applications(spark, sf001)
    got = sketches.heavy_postal_codes(apps).toPandas()
    exact = apps.filter(F.col("postal_code").isNotNull()).groupBy("postal_code").count().toPandas()
    counts = dict(zip(exact.postal_code, exact["count"]))
    assert len(got) == 20
    assert all(counts[c] == n for c, n in zip(got.postal_code, got.approx_rows))
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert {c for c, n in counts.items() if n > twentieth} <= set(got.postal_code)


def test_sampled_audit_counts(spark, sf0001):
    validated = validate_applications(read_applications(spark, sf0001))
    sample = sketches.sampled_quality_audit(validated).toPandas()
    flagged = (validated.select("row_seq", F.explode(F.from_json("data_quality_flags", "map<string,boolean>")))
               .select("row_seq", F.col("key").alias("issue_type")).distinct().toPandas())
    k = flagged.groupby("issue_type").size()
    got = sample.groupby("issue_type").size()
    assert got.to_dict() == {t: min(50, n) for t, n in k.items()}
    assert not sample.duplicated(["issue_type", "row_seq"]).any()
    members = set(map(tuple, flagged[["issue_type", "row_seq"]].values))
    assert all((t, s) in members for t, s in sample[["issue_type", "row_seq"]].values)


def test_identity_matches_union_find(spark, sf0001):
    apps = read_applications(spark, sf0001)
    got = resolve_customers(apps).toPandas().set_index("application_id")
    pdf = apps.select("application_id", usable_email("customer_email").alias("e")).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = set(pdf.application_id.dropna())
    for a, e in pdf.dropna(subset=["application_id"]).itertuples(index=False):
        find(("id", a))
        if e is not None:
            ra, rb = find(("id", a)), find(("em", e))
            if ra != rb:
                parent[ra] = rb
    comps = {}
    for a in ids:
        comps.setdefault(find(("id", a)), []).append(a)
    assert len(got) == len(ids)
    for members in comps.values():
        key = min(members)
        for a in members:
            assert got.loc[a, "customer_key"] == key and got.loc[a, "component_size"] == len(members)


def test_late_rows_match_brute_force(spark, sf0001):
    apps = read_applications(spark, sf0001)
    got = late_rows(apps, "loan_applications", block_rows=100).toPandas()
    pdf = apps.select("row_seq", "updated_at").toPandas()
    expected = []
    for rs, ts in pdf.itertuples(index=False):
        prior = pdf[pdf.row_seq < rs].updated_at.max()
        if pd.notna(ts) and pd.notna(prior) and (prior - ts).total_seconds() > 24 * 3600:
            expected.append(rs)
    assert sorted(got.row_seq) == sorted(expected)


def test_propensity_model_beats_chance(spark, sf001):
    scored = default_propensity(read_applications(spark, sf001), read_servicing(spark, sf001)).toPandas()
    assert set(scored.application_id.str[-1]) <= {"0", "1"}
    pos, neg = scored[scored.label == 1].score, scored[scored.label == 0].score
    auc = sum((p > neg).sum() + 0.5 * (p == neg).sum() for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.6


def test_anomaly_scores_every_row(spark, sf0001):
    apps = read_applications(spark, sf0001)
    scores = anomaly_scores(apps)
    assert scores.count() == apps.count()
    assert scores.filter(F.col("anomaly_score") < 0).count() == 0


def test_transitions_do_not_depend_on_partitioning(spark, sf0001):
    from loanflow.plans.analytics import bucket_transitions
    ups = read_servicing(spark, sf0001)
    counts = [bucket_transitions(ups, partitions=n).groupBy("from_bucket", "to_bucket").count()
              for n in (1, 4, 29)]
    for other in counts[1:]:
        assert counts[0].exceptAll(other).count() == 0 and other.exceptAll(counts[0]).count() == 0
