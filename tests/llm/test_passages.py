import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from loanflow.llm.contamination import _phrase_table, find_contamination, phrase_places
from loanflow.llm.substrings import remove_repeats


def texts():
    """Made-up texts that share passages, with repeats inside one text and odd rows."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefg" for b in ("", "x", "É", "9")]
    passages = [" ".join(rng.choice(words) for _ in range(rng.choice([6, 8, 15]))) for _ in range(8)]
    rows = [" ".join(rng.choice(passages) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(50)))
            for _ in range(60)]
    return rows + [None, "", "  \n\t", "a " * 30, "a\x0ba\tb " * 9, passages[0].replace(" ", "\n"), rows[0], "a, b." * 20]


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_repeats_match_brute_force(spark, bits):
    rows, length = list(enumerate(texts())), 8
    seen, want = set(), {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for i in range(len(words) - length + 1):
            if (window := tuple(words[i:i + length])) in seen:
                covered.update(range(i, i + length))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        want[doc_id] = (kept, len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs, length, bits).collect()}
    assert found == want and sum(x[2] for x in want.values()) > 100


def test_repeated_and_missing_ids_keep_their_words(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(docs).collect()) == [
        ("1", 0), ("1", 0), ("2", 30), ("None", 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_words", [10, 10**6])
def test_contamination_matches_brute_force(spark, block_words):
    rows, length = list(enumerate(texts())), 6
    items = [(str(i), t) for i, t in enumerate(texts()[:12])] + [
        ("short", "A, ax"), ("same", "a-ax!"), ("none", "?"), ("null", None), (None, "a ax aÉ"), ("absent", "zz yy")]
    want = {}
    for doc_id, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for name, item in items:
            parts = plain_words(item)
            n = min(length, len(parts))
            phrases = {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(words)):
                if name is not None and tuple(words[i:i + n]) in phrases:
                    hit.update(range(i, i + n))
                    found.add(name)
        want[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                        bool(hit), sorted(found))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, "a ax", "x")],
                                 "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    result = find_contamination(docs, benchmark, length, block_words).collect()
    assert {r.doc_id: tuple(r)[1:] for r in result if r.doc_id is not None} == want
    assert [r.n_hit for r in result if r.doc_id is None] == [0]


def test_empty_and_near_phrases(spark, tmp_path):
    docs = spark.createDataFrame([(1, "red green blue odd"), (2, "red very green blue odd")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", "red green")], "item_id string, text string")
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    phrases = _phrase_table(benchmark, 10)
    near = phrase_places(docs, phrases, str(tmp_path), slop=1)
    assert {r.doc_id for r in near.select(F.col("doc_id")).collect()} == {1, 2}
