import hashlib
import math

import numpy as np
import pytest

from loanflow.llm.vector_codes import encode_vectors


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds over Python integers, part by part and entry by entry."""
    kept = sorted((i, [math.floor(1024 * x) if abs(x) < 2 ** 50 else int(x) * 1024 for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width: (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda e: (distance(v, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v, _ in kept:
                own[nearest(cut(v, p), book)].append(cut(v, p))
            books[p] = [[sum(c) // len(vs) for c in zip(*vs)] if vs else e for e, vs in zip(book, own)]
    out, by_label = {}, {}
    for i, v, label in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(parts)]
        error = sum(distance(cut(v, p), books[p][e]) for p, e in enumerate(found))
        error = min(error, 2 ** 63 - 1)
        out[i] = ("".join(f"{e:02x}" for e in found), error, label)
        by_label[label] = by_label.get(label, 0) + error
    by_label = {label: min(total, 2 ** 63 - 1) for label, total in by_label.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: (c, e, by_label[label], digest) for i, (c, e, label) in out.items()}


@pytest.mark.parametrize("most", [1.0, 0.004, 1e6, 1e20])
def test_codes_match_plain_rounds(spark, most):
    rng = np.random.default_rng(4)
    near = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in (near[i % 6] + rng.normal(size=8) * 0.1) * most], [None, 1, 2][i % 3])
            for i in range(300)]
    rows += [(300 + i, rows[i][1], 1) for i in range(40)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 7 + [None], 1), (903, [math.nan] * 8, 1), (904, [math.inf] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256)
             for r in encode_vectors(table, 4, 16, 3).collect()}
    assert found == plain_codes(rows, 4, 16, 3)


def test_equal_parts_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [0.5] * 4, None) for i in range(5)], "vec_id long, embedding array<float>, label int")
    assert {(r.code, r.error, r.label_error) for r in encode_vectors(table).collect()} == {("00000000", 0, 0)}
    assert encode_vectors(table.limit(0)).count() == 0
