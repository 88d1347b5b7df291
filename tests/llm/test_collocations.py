"""Collocations against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from salesmart.llm import collocations

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts():
    rng = random.Random(5)
    words = ["the", "Of", "new", "york", "city", "é", "x\u00a0y", "x\0y", "x\0z", "."]
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("new york city " * 60, "en"), ("the the the the the the the", "en")]
    for i in range(300):
        text = " ".join(rng.choices(words, weights=[9, 6, 3, 3, 1, 1, 1, 2, 2, 2], k=rng.randint(1, 40)))
        rows.append((text + rng.choice(["", ", as a matter of fact", "\nAs a MATTER\tof fact!"]), rng.choice(["en", "de", None])))
    return rows


def brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, language in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            total[language or "und"] += len(words)
            for k in range(1, 6):
                counts[language or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for language, n in total.items():
        count, found = counts[language], []
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + k]: a for a, q in sorted((a, q) for q, a in phrases.items())
                 for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        for p, a in phrases.items():
            if inner.get(p, 0) < a:
                score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(language, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("task_suffixes", [collocations.TASK_SUFFIXES, 40])
def test_collocations(spark, monkeypatch, task_suffixes):
    """With few suffixes a task, common pairs are split over several."""
    monkeypatch.setattr(collocations, "TASK_SUFFIXES", task_suffixes)
    rows = texts()
    df = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "'x' AS phrase").repartition(3)
    got = collocations.collocations(df, least=8, top=40)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 8, 40)


def test_a_full_table_of_pairs_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_BITS", 1 << 9)
    rows = texts()
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least=8, top=40)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 8, 40)


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations.collocations(spark.createDataFrame([("a b", "x")], "text string, lang string")).collect() == []
