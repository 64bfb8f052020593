"""Mixing by target weights against a plain queue in memory."""

import re
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from keyflow.llm import mixing

DOCS = "doc_id long, text string, source string, size string, target long"


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share out the budget again and again, as the rule is stated."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, open_ = dict.fromkeys(names, Fraction(0)), Fraction(sum(sizes.values())), set(names)
    while rest and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - 3 * sizes[s]) for s in names)
        for s in names:
            target[s] = min(target[s], Fraction(3 * sizes[s]))
        open_ = {s for s in names if target[s] < 3 * sizes[s]}
    return target


def check(rows, out):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for _i, text, source, *_ in rows:
        sizes[source] += size(text)
    targets, source_of = plain_targets(sizes), {r[0]: r[2] for r in rows}
    texts, taken, largest = {r[0]: r[1] for r in rows}, defaultdict(int), max(map(size, (r[1] for r in rows)))
    assert len(out) == len(rows)
    for r in out:
        s = source_of[r["doc_id"]]
        assert r["size"] == size(texts[r["doc_id"]]) and r["source_size"] == sizes[s]
        assert abs(r["target"] - targets[s]) <= 1e-6 * max(1, r["target"])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
    assert sum(taken.values()) == sum(sizes.values())
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest * len(sizes)


def test_sources_reach_their_targets(spark):
    rows = []
    for i in range(900):
        # One source has a third of all rows and one is tiny, so its excess is shared again.
        source = "hot" if i % 3 == 0 else ["a", "B", None, "é", "z"][i % 5] if i > 30 else "tiny"
        rows.append((i, "w x " * (i % 17) + "\n end", source, None, None))
    rows += [(1000, None, "a", None, None), (1001, "", "empty", None, None), (1002, " \t", None, None, None)]
    df = spark.createDataFrame(rows, DOCS).repartition(7)
    out = mixing.mix_documents(df).collect()
    check(rows, out)
    assert sorted(map(tuple, out)) == sorted(map(tuple, mixing.mix_documents(df.repartition(3)).collect()))


def test_words_are_taken_in_order_of_finish_time(spark):
    rows = [(i, "x " * (1 + i * i % 7), "abcd"[i % 4 if i > 9 else 3], None, None) for i in range(80)]
    df = spark.createDataFrame(rows, DOCS)
    place = dict(df.select("doc_id", F.xxhash64(F.lit(0), F.col("doc_id"))).collect())
    size = {r[0]: len(r[1].split()) for r in rows}
    sums = {s: sum(size[r[0]] for r in rows if r[2] == s) for s in "abcd"}
    targets, line = plain_targets(sums), []
    for s in "abcd":
        done = 0
        for _turn in range(3):
            for i in sorted((r[0] for r in rows if r[2] == s), key=place.get):
                done += size[i]
                line.append((done / targets[s], s, i))
    left, taken = sum(sums.values()), defaultdict(int)
    for _finish, _s, i in sorted(line):
        taken[i] += min(left, size[i])
        left -= min(left, size[i])
    assert {r["doc_id"]: r["taken"] for r in mixing.mix_documents(df).collect()} == {i: taken[i] for i in size}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b c", "s", None, None)] * 5 + [(7, "d", None, None, None)] * 4
    out = mixing.mix_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(out) == 9 and sum(r["taken"] for r in out) == 19
    assert mixing.mix_documents(spark.createDataFrame([], DOCS)).collect() == []
    blank = mixing.mix_documents(spark.createDataFrame([(1, None, None, None, None)], DOCS)).collect()
    assert [tuple(r) for r in blank] == [(1, 0, 0, 0.0, 0)]
