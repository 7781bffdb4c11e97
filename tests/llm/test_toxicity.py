import random

import numpy as np

from loanflow.llm.toxicity import BlockMaxIndex, score_toxicity


def test_block_max_index_is_exact():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        places = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.random(len(places))
        vectors.append((places, weights / np.linalg.norm(weights)))
    dense = np.zeros((500, 40))
    for row, (places, weights) in zip(dense, vectors):
        row[places] = weights
    index = BlockMaxIndex(np.repeat(np.arange(500), [len(v[0]) for v in vectors]), np.concatenate([v[0] for v in vectors]),
                          np.concatenate([v[1] for v in vectors]), 40)
    assert 0 < (index.row < 0).sum() < 40  # both rare and common terms
    for places, weights in vectors[:60]:
        near, scores = index.nearest(places, weights, 15)
        exact = np.sort(dense[:, places] @ weights)[::-1][:15]
        assert np.allclose(scores, exact[exact > 0]) and len(set(near)) == len(near)


def test_nearest_of_many_blocks_are_exact():
    """With more blocks than neighbours asked for; every fifth example has a copy."""
    rng = np.random.default_rng(5)
    dense = rng.random((2000, 60)) * (rng.random((2000, 60)) < 0.4)
    dense[1::5] = dense[::5]
    dense = (dense / np.linalg.norm(dense, axis=1, keepdims=True)).astype(np.float32)
    example, term = np.nonzero(dense)
    index = BlockMaxIndex(example, term, dense[example, term], 60)
    for own in dense[:40].astype(np.float64):
        terms = np.flatnonzero(own)
        near, scores = index.nearest(terms, own[terms], 15)
        exact = (dense.astype(np.float64) @ own).round(12)
        assert near.tolist() == np.lexsort((np.arange(2000), -exact))[:15].tolist() and np.allclose(scores, exact[near], atol=1e-11)


def test_held_out_texts_and_odd_rows(spark):
    """Made-up texts; 'zorg...' and 'blimf' stand for insults."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 9)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randrange(5, 60))]
        toxic = int(rng.random() < 0.25)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Blimf!", "zorga" + word(), "ZORGA" + word()])
        rows.append((i, " ".join(words), toxic))
        labels.append((i, toxic))
    odd = [(900, None, 0), (901, "", 0), (None, "you blimf", 1), (5, rows[5][1], rows[5][2]), (902, "blimf " * 5000, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    learned = spark.createDataFrame([x for x in labels if x[0] < 400] + [(None, 1), (3, None), (10**6, 1)],
                                    "doc_id long, toxic int")
    found = score_toxicity(docs, learned).join(docs.selectExpr("doc_id as id", "toxic").distinct(), None, "inner") \
        .where("doc_id <=> id").collect()
    assert len(found) == 605
    held_out = [r for r in found if r.doc_id is None or r.doc_id >= 400]
    assert np.mean([r.predicted == r.toxic for r in held_out]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.predicted for r in score_toxicity(docs, learned.limit(0)).collect()} == {0}
    assert score_toxicity(docs.limit(0), learned).count() == 0


def test_texts_with_common_words_all_count(spark):
    """Made-up texts that differ but share many words; 'blimf' stands for an insult."""
    rng = random.Random(8)
    common = [f"common{i}" for i in range(60)]
    rows = [(i, " ".join(common + [f"own{rng.randrange(10**9)}" for _ in range(10)] + ["blimf"] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs, docs.where("doc_id < 160").select("doc_id", "toxic")).where("doc_id >= 160").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in found) and len(found) == 40


def test_scores_equal_brute_force(spark):
    """Every word counts: scores are computed again from dense vectors of all words. The texts are made up."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(80)]  # too short to have word beginnings
    rows = [(i, " ".join(rng.choices(words[:60] if i % 3 else words[20:], k=rng.randrange(1, 40))), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, docs.where("doc_id < 180").select("doc_id", "toxic")).collect()}
    counts = np.array([[text.split().count(w) for w in words] for _, text, _ in rows])
    has, toxic = counts > 0, np.array([r[2] for r in rows])
    _, single = np.unique([f"{sorted(set(t.split()))}{y}" for _, t, y in rows[:180]], return_index=True)
    a, b = has[single][toxic[single] == 1], has[single][toxic[single] == 0]
    share = has[single].mean(0)
    stands_out = (a.mean(0) - b.mean(0)) / np.sqrt(share * (1 - share) * (1 / len(a) + 1 / len(b)))
    vectors = np.where(has, 1 + np.log(np.maximum(counts, 1)), 0) * (np.log(241 / (1 + has.sum(0))) + 1) * (1 + np.maximum(stands_out, 0) ** 2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, own in enumerate(vectors @ vectors[:180].T):
        near = np.argsort(-own, kind="stable")[:15]
        votes = own[near] ** 2
        base = toxic[:180].mean()
        assert abs(found[i].score - (votes @ toxic[near] + 0.25 * base) / (votes.sum() + 0.25)) < 1e-6
