import random

from pyspark.sql import functions as F

from loanflow.operators.components import connected_components
from loanflow.operators.identity import resolve_customers


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(3, 3), (500, 500), (7, None), (7, 7)]
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent}
    assert len(found) == len(parent)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_chain_of_300_ids_is_one_customer(spark):
    rows = [(f"A{i:04d}", f"mail{(i + k) // 2 if k else i // 2 + 1000}@example.com") for i in range(300) for k in (0, 1)]
    apps = spark.createDataFrame(rows + [(None, "mail3@example.com"), ("B", None)],
                                 "application_id string, customer_email string")
    found = resolve_customers(apps)
    assert {tuple(r) for r in found.groupBy("customer_key", "component_size").agg(F.count("*")).collect()} == {
        ("A0000", 300, 300), ("B", 1, 1)}
