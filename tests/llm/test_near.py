"""Near duplicates against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import near
from keyflow.llm.components import connected


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def groups_by_hand(texts):
    """Smallest connected id of each id, from all pairs."""
    bags, root = {i: bag(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for i in ids:
        for j in ids:
            if j < i and (similarity(bags[i], bags[j]) >= 0.8):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in ids}


def changed(words, n, rnd):
    out = list(words)
    for i in rnd.sample(range(len(out)), n):
        out[i] = f"w{rnd.randrange(10**6)}"
    return " ".join(out)


def test_groups_match_all_pairs(spark):
    # Made-up texts: families of copies with a few changed words, repeats, odd rows.
    rnd = random.Random(3)
    texts = {}
    for family in range(12):
        base = [f"v{rnd.randrange(3000)}" for _ in range(rnd.choice([60, 150, 400]))]
        for _ in range(rnd.choice([1, 5, 40])):
            texts[len(texts)] = changed(base, rnd.choice([0, 1, 1, 2, 5, 12]), rnd)
    for odd in [None, "", " \n", "one", "one", "one two", "a b c d e", "x " * 3000, "x " * 2900, "x " * 2000]:
        texts[len(texts)] = odd
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, group_id int, bands int")
    got = {r.doc_id: r.group_id for r in near.near_groups(docs).collect()}
    assert got == groups_by_hand(texts)
    kept = near.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(got.values())


@pytest.mark.parametrize("chunk", [near.CHUNK, 2000])
def test_pairs_unlike_the_centres_are_found(spark, monkeypatch, chunk):
    # Made-up texts: ten pairs of near copies, all in one bucket.
    monkeypatch.setattr(near, "CHUNK", chunk)
    rnd = random.Random(5)
    texts = []
    for _ in range(10):
        base = [f"v{rnd.randrange(10**6)}" for _ in range(150)]
        texts += [" ".join(base), changed(base, 1, rnd)]
    docs = spark.createDataFrame(list(zip(range(20), texts)), "doc long, text string")
    groups = near.similar_groups(docs, docs.selectExpr("1L as bucket", "doc"))
    assert {r.node: r.group for r in groups.collect()} == {i: i - i % 2 for i in range(20)}


def test_links_grow_with_documents_not_pairs(spark, monkeypatch):
    # Made-up texts: one bucket of 3 families, each of 100 copies with a changed word.
    monkeypatch.setattr(near, "CHUNK", 20_000)
    rnd = random.Random(8)
    bases = [[f"v{rnd.randrange(10**6)}" for _ in range(150)] for _ in range(3)]
    texts = [changed(base, 1, rnd) for base in bases for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    alone = docs.selectExpr("doc as node", "doc as `group`")
    links = near.links_between_groups(docs.selectExpr("1L as bucket", "doc"), docs, alone)
    links.persist()
    assert {r.node: r.group for r in connected(links).collect()} == {i: i - i % 100 for i in range(300)}
    # All pairs would be 14,850.
    assert links.count() < 2000


def test_shared_items_are_counted():
    rnd = np.random.default_rng(2)
    bags = [rnd.integers(0, 40, n).astype(np.uint64) for n in (0, 1, 30, 500)]
    sets = [near.numbered(b) for b in bags]
    want = [[sum((Counter(a.tolist()) & Counter(b.tolist())).values()) for b in bags] for a in bags]
    assert near.common_items(sets, sets).tolist() == want


def test_registers_agree_as_often_as_texts_are_alike():
    rnd = np.random.default_rng(1)
    a = np.repeat(rnd.integers(0, 2**63, 300).astype(np.uint64), rnd.integers(1, 9, 300))
    b = np.concatenate([a[: len(a) * 2 // 3], a[:200], rnd.integers(0, 2**63, 100).astype(np.uint64)])
    times = near.signatures([a, b], 6000)
    assert abs((times[0] == times[1]).mean() - near.overlap(a, b)) < 0.03


def test_chains_and_stars_connect(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 300)] + [(7, 7)]
    got = {r.node: r.group for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near.near_groups(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "alone")], schema)
    assert sorted(map(str, near.near_groups(rows).select("group_id").toPandas().group_id)) == ["4.0", "4.0", "nan"]
    assert near.one_of_each_group(rows).count() == 3
