"""Ranked search against scoring every pair of text and query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sensorlake.llm.lexical_search import search

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall("[0-9A-Za-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER))


def _ranked(docs, items, most):
    bags = [(doc_id, len(found), Counter(found)) for doc_id, text in docs if (found := _terms(text))]
    n, total, often = len(bags), sum(size for _, size, _ in bags), Counter(t for _, _, bag in bags for t in bag)
    rows = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) for t in set(_terms(text))}
        scores = []
        for doc_id, size, bag in bags:
            m = 50 + 50 * size * n // total
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t, w in weights.items() if bag[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=str)


def _found(spark, docs, items, most):
    left = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, m long, bag string").repartition(5)
    right = spark.createDataFrame([(*i, 1.0) for i in items], "item_id long, text string, score double")
    return sorted(map(tuple, search(left, right, most).collect()), key=str)


def test_ranking_equals_scoring_every_pair(spark):
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(4000)] + ["É", "éa", "ÀB", "日本語", "naïve"] * 20
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 2, 5, 40])))) for i in range(600)]
    docs += [(i, docs[7][1] + ", other") for i in range(600, 800)]  # one large class with unknown words
    docs += [(900, None), (901, ""), (902, " .-\n"), (903, "W1 w1\x00W2_w3"), (904, "w5 " * 100_000), docs[3], docs[3], (None, docs[3][1])]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(30)] + [(50, docs[7][1]), (51, docs[3][1]), (52, None), (53, "?"), (54, "unheard")]
    for most in (1, 7, 50):
        assert _found(spark, docs, items, most) == _ranked(docs, items, most)


def test_empty_tables_give_nothing(spark):
    assert _found(spark, [], [(1, "a word")], 5) == []
    assert _found(spark, [(1, "a word")], [], 5) == []
    assert _found(spark, [(1, None)], [(1, "a word")], 5) == []


def test_queries_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr("sensorlake.llm.lexical_search.GROUP_BYTES", 8)
    docs, items = [(1, "red blue"), (2, "blue green"), (3, "green")], [(1, "red"), (2, "blue"), (3, "green"), (4, "blue red")]
    assert _found(spark, docs, items, 2) == _ranked(docs, items, 2)
