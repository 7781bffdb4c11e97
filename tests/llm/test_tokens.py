import os
import random
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from loanflow.llm.elias_fano import EliasFano
from loanflow.llm.packing import fullest, pack_documents, plan_sequences
from loanflow.llm.token_ids import Encoder
from loanflow.llm.token_store import token_digests, write_token_store

SCHEMA = "doc_id long, text string, path string"
TEXTS = ["One two  three", None, "", "x " * 3000, "One two  three", "é\n\n中文 <|endoftext|>", "word" * 900, "  "]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    rng, encode = random.Random(2), Encoder(vocabulary(name))
    parts = ["a", "B", "'s", " ", "  ", "\n", "\t", "\x1c", "\xa0", chr(0x3000), chr(0x2003), chr(0x85), "à", "è", "é", "e" + chr(0x301), "ß", "Σ", "1", "23",
             ".", "!?", "<|endoftext|>", "中文", "\r\n", "_"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(6000)]
    for text, ids in zip(texts, encode.encode(pa.array(texts))):
        assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [3, 3, 9, 1000, 10**15], list(range(0, 90000, 7))])
def test_elias_fano_round_trip(values):
    coded, end = EliasFano.from_bytes(data := EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert end == len(data) and coded.select(0, len(values)).tolist() == values
    for i in range(0, len(values), 97):
        assert coded.select(i, i + 1).tolist() == [values[i]]
    assert len(values) < 1000 or len(data) < len(values)


def expected(rows, tokenizer):
    tokenizer = Encoder(tokenizer).tokenizer
    start = 0
    for doc_id, text in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_store_round_trip(spark, tmp_path):
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS * 5)] + [(None, "no id")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA).repartition(3)
    manifest = write_token_store(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path / "ids"))
    found = sorted(map(tuple, token_digests(manifest).collect()), key=lambda x: x[1])
    assert found == list(expected(rows, vocabulary("byte_bpe_50k.json")))


def test_empty_tables(spark, tmp_path):
    empty, path = spark.createDataFrame([], SCHEMA), vocabulary("word_bpe_49k.json")
    assert token_digests(write_token_store(empty, path, str(tmp_path / "none"))).count() == 0
    assert pack_documents(empty, path).count() == 0


def test_fullest_is_the_best_subset():
    rng = random.Random(1)
    for _ in range(60):
        counts = {rng.randrange(1, 12): rng.randrange(1, 3) for _ in range(4)}
        room = rng.randrange(30)
        best = max(sum(x) for n in range(9) for x in combinations_with_replacement(counts, n)
                   if sum(x) <= room and all(x.count(k) <= counts[k] for k in x))
        taken = fullest(counts, room)
        assert sum(taken) == best and all(taken.count(k) <= counts[k] for k in taken)


def test_plan_fills_sequences():
    rng = random.Random(4)
    counts = {rng.randrange(1, 150): rng.randrange(1, 50) for _ in range(120)}
    places = plan_sequences(counts, 300)
    assert {k: sum(p[2] for p in places if p[0] == k) for k in counts} == counts
    sequences = max(p[3] + p[2] for p in places)
    assert sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 300 + 1


def test_packed_pieces_leave_no_gap(spark):
    path = vocabulary("word_bpe_49k.json")
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, "a b"), (3, "a b")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA).repartition(3)
    pieces = pack_documents(docs, path, capacity=64).collect()
    tokenizer, want = Encoder(path).tokenizer, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, k, s, len(ids[s:s + 64]), zlib.crc32(np.array(ids[s:s + 64], "<u4").tobytes()))
                 for k, s in enumerate(range(0, len(ids), 64))]
    assert sorted((tuple(p)[:5] for p in pieces), key=str) == sorted(want, key=str)
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 64 and len(end) <= 1.1 * sum(end.values()) / 64 + 1
