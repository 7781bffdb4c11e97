import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanflow.llm.bitmaps import contains
from loanflow.llm.jaccard_join import _common_anchors, _common_shingles, _described, _ties, near_duplicates


def brute_force(rows, length=5):
    sets = {}
    for doc_id, text in rows:
        words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace(
            "\t", " ").replace("\n", " ").split(" ") if w]
        sets[doc_id] = ({tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
                        or ({tuple(words)} if words else set()))
    label = {x: x for x in sets}
    ids = sorted(sets)
    for _ in ids:
        before = dict(label)
        for a in ids:
            for b in ids:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return {x: (len(sets[x]), label[x]) for x in ids}


def corpus():
    """Made-up families of edited copies, a passage shared by unrelated texts, and odd rows."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(30))
    passage = " ".join(word() for _ in range(30))
    rows = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice([8, 60, 120]))]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [" ".join(word() for _ in range(60)) + " " + passage for _ in range(25)]
    rows += [None, "", " \t\n", "One two", "one  TWO", "two one", "É a b c d", "é a b c d", "x " * 40, "x " * 50]
    return list(enumerate(rows))


@pytest.mark.parametrize("limits", [{}, {"region_shingles": 150, "pivot_shingles": 400}])
def test_matches_brute_force(spark, limits):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, region string")
    found = near_duplicates(docs, **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_long_chain_of_revisions(spark):
    """Made-up revisions that link two versions apart; which component is the largest changes between rounds."""
    rows = [(i, " ".join(f"w{j}" for j in range(i, i + 24))) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), region_shingles=100, pivot_shingles=160)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, None)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(2, 0, 2), (4, 2, 4), (4, 2, 4), (None, 2, None), (None, 2, None)]


def test_every_common_anchor_is_known(spark):
    """300,000 anchors of nine documents each are too many for a short list; those of eight documents stay rare."""
    nine = spark.range(9).select(F.sequence(F.lit(1), F.lit(300_000)).cast("array<long>").alias("anchors"))
    eight = spark.range(8).select(F.sequence(F.lit(300_001), F.lit(300_100)).cast("array<long>").alias("anchors"))
    late = contains(_common_anchors(nine.unionByName(eight)), np.arange(1, 300_101, dtype=np.uint64))
    assert late[:300_000].all() and not late[300_000:].any()


def test_a_passage_in_unrelated_texts_ties_none_of_them(spark):
    """Made-up texts of 40 words of their own around 20 shared ones."""
    passage = " ".join(f"shared{i}" for i in range(20))
    own = lambda doc, start: " ".join(f"w{doc}x{i}" for i in range(start, start + 20))
    docs = spark.createDataFrame([(d, f"{own(d, 0)} {passage} {own(d, 20)}") for d in range(60)], "doc_id long, text string")
    common = _common_shingles(docs, _described(docs, 5, 80), 5, 80)
    assert _ties(_described(docs, 5, 80, common), 80).isEmpty()
