import hashlib
import random

import numpy as np
import pytest

from loanflow.llm.byte_repeats import remove_repeated_bytes
from loanflow.llm.suffix_sort import Suffixes


def test_suffixes_sort_within_groups():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    starts, lengths = rng.integers(0, 3960, 900), rng.integers(0, 40, 900)
    groups = np.sort(rng.integers(0, 1000, 900) ** 2 // 40000)
    text = [data[s: s + n].tobytes() for s, n in zip(starts, lengths)]
    order, common = Suffixes(data, starts, lengths).sort(groups)
    assert [(groups[i], text[i]) for i in order] == sorted(zip(groups, text))
    for i, j, n in zip(order[:-1], order[1:], common[1:]):
        if groups[i] != groups[j]:
            assert n == -1
        else:
            assert text[i][:n] == text[j][:n] and (n == min(lengths[i], lengths[j]) or text[i][n] != text[j][n])


def texts():
    """Made-up texts that share passages, with changed letters, repeats inside one text and odd rows."""
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.choice([15, 40, 90]))) for _ in range(8)]
    rows = ["".join(rng.choice(passages) if rng.random() < 0.3 else rng.choice("abcdefgh é") for _ in range(rng.randrange(60)))
            for _ in range(80)]
    changed = [t[: len(t) // 2] + "#" + t[len(t) // 2 + 1:] for t in rows[:30]]
    return rows + changed + [None, "", "short", "a" * 300, "ab" * 100, "a" * 20, rows[0], "€" * 50, "x" + "a" * 50]


@pytest.mark.parametrize("length, crowd", [(20, 10**6), (21, 1), (7, 10**6)])
def test_repeats_match_brute_force(spark, length, crowd):
    rows, seen, want = list(enumerate(texts())), set(), {}
    for doc_id, text in rows:
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if (string := data[i: i + length]) in seen:
                covered.update(range(i, i + length))
            seen.add(string)
        kept = bytes(b for i, b in enumerate(data) if i not in covered)
        spans = sum(i - 1 not in covered for i in covered)
        want[doc_id] = (kept, len(data), len(covered), spans, hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in remove_repeated_bytes(docs, length, crowd).collect()}
    assert found == want and sum(x[2] for x in want.values()) > 1000


def test_repeated_and_missing_ids_keep_their_bytes(spark):
    text = "".join(map(str, range(80)))
    rows = [(1, text), (1, text), (None, text), (2, text + "!"), (3, "other"), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_bytes(docs).collect()) == [
        ("1", 0), ("1", 0), ("2", 150), ("3", 0), ("3", 150), ("None", 0)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
