"""Runs, spelling variants and fingerprints against plain versions, on texts made up for these tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platter.llm import fingerprints, periodic_runs, spelling

ODD = [None, "", " \t\n ", "one", "a " * 12, "a " * 11, "x" * 50_000, "é ß é ß é ß\x1c é ß é ß é ß é ß", "same line\n" * 9]


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            if not s and start is not None:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def repeating():
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.choice([5, 13, 40, 150]))
        start = rng.randrange(len(words))
        cycle = words[start : start + 1 + (len(words) - start) // rng.randint(2, 6)]
        texts.append(" ".join((words[:start] + cycle * len(words))[: len(words)]))
    return texts + texts[:5] + ODD


def test_runs_match_a_plain_search(spark, repeating):
    docs = spark.createDataFrame(list(enumerate(repeating)), "id long, text string").repartition(3)
    for row in docs.select("id", periodic_runs.periodic_runs("text").alias("r")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", repeating[row["id"]] or "")
        runs = plain_runs(words)
        assert row["r"]["n_words"] == len(words) and sorted(map(tuple, row["r"]["runs"])) == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["r"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert docs.limit(0).select(periodic_runs.periodic_runs("text")).count() == 0


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_forms_match_all_pairs(spark):
    rng = random.Random(4)
    counts = Counter({"aaaaaa": 700, "aaaaaaa": 100, "aaaabaa": 30, "aaaabba": 6, "àaaaaa": 9, "Àaaaaa": 7})
    counts |= {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice([5, 6, 30, 200]) for _ in range(300)}
    tokens = [w if i % 2 else w.replace("b", "B") for w, n in counts.items() for i in range(n)] + ["scarce1scarce", "shrt"] * 2
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i : i + 90]) for i in range(0, len(tokens), 90)] + [None, "", "q" * 3000]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    form = {}
    for w in counts:
        best = min((v for v in counts if v != w and near(v, w)), key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        assert got.pop(w) == (form[w], root, n, sum(near(v, w) for v in counts if v != w), counts[form[w]] if form[w] else None)
    assert not got
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).count() == 0


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    long, short = text(6000), text(40)
    inside = " ".join(long.split()[1000:1800])
    pairs = [(long, inside), (long, long), (long, text(3000)), (short, short + " more"), (None, ""), ("a", "b"), ("", "a b"), (" a\tb ", "a b")]
    df = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": fingerprints.sketch("a"), "y": fingerprints.sketch("b")})
    both = fingerprints.sketch(F.concat_ws(" ", "a", "b"), width=1)
    apart = fingerprints.merged(fingerprints.sketch("a", width=1), fingerprints.sketch("b", width=1))
    rows = df.select(fingerprints.likeness("x", "y"), fingerprints.containment("y", "x"), fingerprints.as_text("x"), fingerprints.as_text("y"), F.col("x"), both == apart).collect()
    like, within = [r[0] for r in rows], [r[1] for r in rows]
    assert like[0] == pytest.approx(796 / 5996, abs=0.05) and within[0] == 1
    assert like[1] == 1 and like[2] == within[2] == 0 and like[4] == 1 and like[5:] == [0, 0, 1]
    assert [r[2] == r[3] for r in rows] == [False, True, False, rows[3][2] == rows[3][3], True, False, False, True]
    assert len(rows[0]["x"]) == pytest.approx(5996 / 8, rel=0.15) and len(rows[0][2]) == 16 * len(rows[0]["x"])
    assert all(r[5] for r in rows[:3])
