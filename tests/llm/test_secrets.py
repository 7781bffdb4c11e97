import random
import string

from loanflow.llm.secrets import candidates, redact, scan_secrets


def test_forest_keeps_secrets_and_drops_look_alikes(spark):
    """All keys here are random strings made up for the test."""
    rng = random.Random(9)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    word = lambda: "".join(rng.choice(["er", "th", "an", "ing", "on", "ver", "lich"]) for _ in range(rng.randrange(1, 4)))
    rows, planted = [], set()
    for i in range(400):
        words = [word() for _ in range(40)]
        kind = i % 8
        extra = {0: "AKIA" + draw(string.ascii_uppercase + string.digits, 16), 1: draw("0123456789abcdef", 40),
                 2: draw("0123456789abcdef", 18)}.get(kind)
        if extra:
            planted.add((i, extra))
            words.insert(20, {0: extra, 1: f'token = "{extra}"', 2: f"password={extra}"}[kind])
        elif kind == 3:
            words.insert(20, "verlicheringanonthverlich")
        elif kind == 4:
            words.insert(20, "https://example.com/thing/2024/ver-lich-ing-on-thing")
        elif kind == 5:
            words.insert(20, "4111-1111-1111-1111")
        rows.append((i, " ".join(words), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "er " * 20000, "x"), (None, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    secrets = scan_secrets(docs)
    found = {(r.doc_id, r.secret) for r in secrets.collect() if r.doc_id is not None}
    assert len(found ^ planted) <= 0.02 * len(planted)
    clean = {r.doc_id: r.text for r in redact(docs, secrets).collect()}
    assert len(clean) == len(rows) and clean[900] is None
    assert not any(secret in clean[i] for i, secret in found)
    assert all(clean[i] == t for i, t, _ in rows if i is not None and i not in {x for x, _ in found})


def test_every_place_and_short_values(spark):
    """All keys and passwords here are made up for the test."""
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    filler = "the weather in the north stays over there and then some other thing "
    rows = [(i, f'{filler} token = "{draw(32)}" {filler}') for i in range(60)]
    rows += [(100 + i, f"{filler} https://example.com/files/{draw(32)}/thing {filler}") for i in range(60)]
    twice = draw(32)
    expected = {200: twice, 201: "k7#Qz!92x", 202: "p4$$w0rd", 203: "Xy7!&b(d9", 204: "a8?f+Z.31q"}
    rows += [(200, f'{filler} https://example.com/files/{twice}/thing {filler} token = "{twice}" {filler}'),
             (201, f"{filler} password={expected[201]} {filler}"), (202, f'{filler} "password": "{expected[202]}", {filler}'),
             (203, f"user=me;pwd={expected[203]};server=there {filler}"), (204, f"{filler} (password: {expected[204]}).")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.secret) for r in scan_secrets(docs).collect()]
    assert sorted(x for x in found if x[0] >= 100) == sorted(expected.items())


def test_very_long_values(spark):
    """Made-up values without an end in sight, of signs that take two characters each in Java."""
    texts = ["password=" + "a\U0001F511" * 40_000, "token: " + "," * 20_000 + "x", "pwd=" + "a;b" * 40_000, "secret=" + "x&y=" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in candidates(docs).collect()} >= {0, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_secrets(docs).count() == 0
