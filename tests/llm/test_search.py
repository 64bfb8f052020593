"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, top=20):
    found = [(i, Counter(x.translate(LOWER) for x in TERM.findall(t or ""))) for i, t, *_ in docs]
    found = [(i, c) for i, c in found if c]
    n, total = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    out = []
    for item, text, *_ in items:
        wanted, scores = Counter(x.translate(LOWER) for x in TERM.findall(text or "")), []
        for i, c in found:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(k * weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in wanted.items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def ranking(spark, docs, items, parts=3):
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(parts)
    items = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    return sorted(map(tuple, search.ranked_documents(docs, items).collect()))


def test_ranking_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    words = ["aé", "Straße", "x1", "THE", "the", "ŉ", "İx", "42", "q r", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.integers(0, 40)), None) for i in range(700)]
    docs += [(9000, None, None), (9001, "", None), (9002, "the " * 50_000, None), (None, "w1 w2 w3", None), (5, docs[5][1], None)]
    # Many equal texts, so that equal scores rank by id.
    docs += [(2000 - i, "w7 w8 the", None) for i in range(60)]
    items = [(i, text(1 + i % 9), None) for i in range(75)] + [(100, None, None), (101, "?!", None), (102, "w7 w7 w8", None), (102, "w7 w7 w8", None), (103, "unknown", None)]
    assert ranking(spark, docs, items) == plain_ranking(docs, dict.fromkeys(items))


def test_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 40)
    monkeypatch.setattr(search, "CELLS", 100)
    docs = [(i, f"a{i % 7} b{i % 5} c", None) for i in range(90)]
    items = [(i, f"a{i} b{i}", None) for i in range(20)]
    assert ranking(spark, docs, items) == plain_ranking(docs, items)


def test_empty_tables(spark):
    assert ranking(spark, [], [(1, "a", None)]) == []
    assert ranking(spark, [(1, "a", None)], []) == []
    assert ranking(spark, [(1, "a", None)], [(1, None, None)]) == []


def test_batches_below_the_weakest_score_are_left_out():
    """Few of the pairs are scored, and the best documents are still found."""
    rng = np.random.default_rng(0)
    weights = np.full(400, 100)
    items = [(np.arange(i * 5, i * 5 + 5), np.full(5, 100)) for i in range(80)]
    found = search.Search(search.ItemTree(items), 3)
    parts = np.zeros((400, 2000), np.int64)
    for d in range(2000):
        parts[(d % 80) * 5 + rng.permutation(5)[:3], d] = rng.integers(1, 50, 3)
    found.add(np.arange(2000), *search.document_tree(parts, weights))
    assert found.scored < 80 * 2000 / 10
    for place, item in enumerate(found.tree.order):
        scores = items[item][1] @ parts[items[item][0]]
        assert found.best[place][0].tolist() == sorted(scores.tolist(), reverse=True)[:3]
