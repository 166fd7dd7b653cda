"""Phrase mining against counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from bazaar.llm.phrases import top_phrases

SCHEMA = "text string, lang string"


def from_all_counts(rows, top, least):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            run = re.findall(r"[^ \t]+", piece)
            words[lang] += len(run)
            for size in range(1, 5):
                counts[lang].update(tuple(run[i:i + size]) for i in range(len(run) - size + 1))
    want = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:z] for p, a in often.items() for i in range(len(p)) for z in range(i + 2, len(p) + 1) if z - i < len(p) and 100 * a >= 80 * f[p[i:z]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(want)


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: common words, set phrases inside and outside longer ones, copies, odd rows.
    rng = random.Random(7)
    words = ["the", "of", "Élan", "and", "a", "to", "x9", "ÉTÉ"] + [f"w{i}" for i in range(12)]
    fixed = ["New York City Hall", "new york", "in spite of", "for the time being", "carpe diem", "tic\ttac"]
    line = lambda: " ".join(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(1, 12)))
    rows = [("".join(line() + rng.choice([" ", ". ", ",", "\n", "\r\n", "!?"]) for _ in range(5)), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(600)]
    return rows + [("one text that was copied many times over", "en")] * 40 + [(None, "en"), ("", None), (" \t\n", "fr"), ("alone", "xx")]


@pytest.mark.parametrize("top", [1, 10, 2000])
def test_phrases_equal_those_of_all_counts(spark, texts, top):
    got = top_phrases(spark.createDataFrame(texts, SCHEMA).repartition(3), top=top)
    assert sorted(tuple(r) for r in got.collect()) == from_all_counts(texts, top, 30)


def test_one_very_long_text_and_an_empty_table(spark):
    long = [("tick tock " * 2_000_000 + "end", "en")]
    got = [tuple(r) for r in top_phrases(spark.createDataFrame(long, SCHEMA), top=2).collect()]
    n = 2_000_000
    assert sorted(got)[0][:4] == ("en", 1, "tick tock tick tock", n - 1)
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
