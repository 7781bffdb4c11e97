import numpy as np
import pytest

from loanflow.llm.small_world import SmallWorld
from loanflow.llm.vector_duplicates import linked, vector_duplicates


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_links_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 16))
    rows = [c + rng.normal(size=16) * spread for c in centres for spread in (0, 0.05, 0.15, 0.3)]
    rows += [centres[0] + rng.normal(size=16) * 0.1 for _ in range(200)] + [centres[1]] * 30 + [centres[1] * 2]
    table = np.array(rows)
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(table))
    while True:
        new = np.array([label[x].min() for x in near])
        if (new == label).all():
            break
        label = new
    data = [(i, x.tolist(), "x") for i, x in enumerate(table)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (5005, []),
           (None, table[0].tolist())]
    vectors = spark.createDataFrame(data + [(i, x, "x") for i, x in odd], "vec_id long, embedding array<double>, point string")
    found = vector_duplicates(vectors, shard_rows=shard_rows).collect()
    assert len(found) == len(data) + len(odd)
    by_id = {r.vec_id: r for r in found}
    counts = np.array([by_id[i].n_links for i in range(len(table))])
    assert (counts <= near.sum(1) - 1).all() and counts.sum() >= 0.99 * (near.sum() - len(table))
    assert np.mean([by_id[i].component_id == label[i] for i in range(len(table))]) > 0.99
    assert all(by_id[i][1:] == (0, i, True) for i, _ in odd if i)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_no_group_of_near_copies_is_lost():
    rng = np.random.default_rng(1)
    groups = [c + rng.normal(size=(rng.integers(30, 61), 64)) * 0.05 for c in rng.normal(size=(120, 64))]
    table = np.concatenate([*groups, rng.normal(size=(3000, 64))])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    graph, true, found = SmallWorld.build(unit.astype(np.float32)), (unit @ unit.T >= 0.95).sum(1), np.zeros(len(unit), int)
    for low in range(0, len(unit), 512):  # no audit helps the search
        query, _ = linked(graph, unit, unit[low: low + 512], 0.95, np.zeros(0, int))
        found[low: low + 512] += np.bincount(query, minlength=len(unit[low: low + 512]))
    assert (found <= true).all() and (found - 1).sum() >= 0.99 * (true - 1).sum()
    assert not ((found == 1) & (true > 1)).any()


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_duplicates(vectors).collect()] == [(1, 0, 1, True)]
    assert vector_duplicates(vectors.limit(0)).count() == 0
