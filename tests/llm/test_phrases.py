import random
import re
from collections import Counter, defaultdict

import pytest

from loanflow.llm.phrases import mine_phrases


def plain_phrases(rows, top, longest, least, covered):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i:i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        found = []
        for p, a in known.items():
            if p not in dropped:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], words[lang], score))
        out += [(lang, rank, x[2].decode(), *x[3:]) for rank, x in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_texts():
    """Made-up texts: fixed phrases among words of very different frequency."""
    rng = random.Random(3)
    common = [f"{a}{b}" for a in "abcdef" for b in "xyzéÉ"]
    fixed = [" ".join(rng.choice(common) for _ in range(rng.choice([2, 3, 4, 5]))) for _ in range(40)]
    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.4 else common[int(len(common) * rng.random() ** 3)] for _ in range(60)]
        return "".join(x.title() if rng.random() < 0.1 else x + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n"]) for x in parts)
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]), text()) for _ in range(250)]
    return rows + [("en", None), ("en", ""), ("fr", "one two"), ("en", "ab " * 300), ("de", " . ,\n")] + rows[:3]


@pytest.mark.parametrize("top", [3, 40, 5000])
def test_phrases_match_brute_force(spark, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(5)
    found = [tuple(r) for r in mine_phrases(docs, top, 4, 6, 80).collect()]
    want = plain_phrases(rows, top, 4, 6, 80)
    assert sorted(found) == want and len(want) > 5


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0


def test_words_that_are_also_names_of_languages(spark):
    rows = [("es", "de la casa. en la casa. es")] * 4 + [("de", "es war so. en de war so")] * 5 + [("en", "de en es. la casa en")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in mine_phrases(docs, 50, 4, 3, 80).collect()) == plain_phrases(rows, 50, 4, 3, 80)
