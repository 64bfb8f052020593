"""Heavy groups split into chunks give the same running values as one
unsplit window (brute force)."""

import random

from pyspark.sql import functions as F

from helpers import BASE_MS, counting_reads, records, rows_of, sorted_rows, write_records
from keyflow.operators.joins import asof_join
from keyflow.operators.scan import Running, ordered_scan
from keyflow.plans import primary, topic_health
from keyflow.sources.topics import read_topic


def _events(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 9)}"
        value = rng.choice(["", " x ", None, "abc", "\U0001F600 ", "ß"])
        rows.append([key, value, rng.randint(0, 10_000_000), rng.randint(0, 2), rng.randint(0, 10**9)])
    return rows


def test_running_length_chunked_equals_unchunked(spark):
    e = records(spark, _events(spark))
    whole = primary.running_length(e)
    split = primary.running_length(e, rows_per_chunk=16)
    cols = ("partition", "offset", "key", "value", "ts_ms")
    assert rows_of(split, *cols) == rows_of(whole, *cols)


def test_ordered_scan_exclusive_max_with_chunks(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), i * 7 + rng.randint(0, 3), rng.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, pos long, t long")
    out = ordered_scan(df, ["g"], ["pos"], [Running("prev", "max", "t", inclusive=False)], "pos", rows_per_chunk=10)
    expected = []
    for g in (0, 1):
        best = None
        for _, pos, t in sorted(r for r in rows if r[0] == g):
            expected.append((g, pos, best))
            best = t if best is None else max(best, t)
    assert rows_of(out, "g", "pos", "prev") == sorted_rows(expected)


def test_asof_join_chunked_equals_unchunked(spark):
    rng = random.Random(11)
    ev = records(spark, [["hot" if rng.random() < 0.7 else "k", f"e{i}", rng.randint(0, 1000)] for i in range(300)])
    ev = ev.withColumn("ts_ms", F.unix_millis("ts"))
    vs = records(spark, [["hot" if rng.random() < 0.7 else "k", rng.choice([f"v{i}", None]), rng.randint(0, 1000)]
                         for i in range(200)])
    a = asof_join(ev, vs, "ts_ms")
    b = asof_join(ev, vs, "ts_ms", rows_per_chunk=8)
    assert rows_of(a, "key", "value", "table_value") == rows_of(b, "key", "value", "table_value")


def test_join_fanout_counts_pairs_without_forming_them(spark):
    rng = random.Random(2)
    rows_a = [[f"k{rng.randint(0, 2)}", "a", rng.randint(0, 9_000_000)] for _ in range(150)]
    rows_b = [[f"k{rng.randint(0, 2)}", "b", rng.randint(0, 9_000_000)] for _ in range(150)]
    rows_b.append([rows_a[0][0], "b", rows_a[0][2] + 3_600_000])  # exactly on the bound
    out = topic_health.join_fanout_by_key(records(spark, rows_a), records(spark, rows_b), rows_per_chunk=8)
    expected = {}
    for ka, _, ta in rows_a:
        for kb, _, tb in rows_b:
            if ka == kb and abs(ta - tb) <= 3_600_000:
                expected[ka] = expected.get(ka, 0) + 1
    assert {r.key: r.pairs for r in out.collect()} == expected


def test_key_variants_leave_the_topics_once_counted(spark, tmp_path):
    """The result rests on stored counts, so using it does not read the topics again."""
    a = [(0, 1, BASE_MS, "7", "x"), (0, 1, BASE_MS, "7", "x"), (0, 2, BASE_MS, None, "x"), (0, 3, BASE_MS, " 7", None), (0, 4, BASE_MS, "8", "x")]
    b = [(0, 1, BASE_MS, "007", "y"), (0, 2, BASE_MS, "7", "y"), (0, 3, BASE_MS + 3_600_001, "07", "y")]
    for name, rows in (("a", a), ("b", b), ("c", [])):
        write_records(tmp_path, name, rows)
    out = topic_health.key_variants({f"input-{t}": read_topic(spark, f"{tmp_path}/{t}.parquet") for t in "abc"})
    expected = [(" 7", "7", 1, 0), ("007", "7", 1, 1), ("07", "7", 1, 0), ("7", "7", 2, 1)]
    assert rows_of(out, "key", "base_key", "records", "missed_pairs") == expected
    assert out.inputFiles() == []


def test_outlying_position_leaves_chunks_near_the_budget(spark):
    from pyspark.sql import functions as F

    from keyflow.operators.scan import Running, chunk_cuts, in_chunks, ordered_scan

    rows = spark.range(20_000).select(
        F.lit("k").alias("key"), F.when(F.col("id") == 0, 10**12).otherwise(F.col("id")).alias("t"), F.lit(1).alias("one")
    )
    sizes = in_chunks(rows, "t", chunk_cuts(rows, ["key"], "t", 1_000)).groupBy("_chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 2_000
    scanned = ordered_scan(rows, ["key"], ["t"], [Running("n", "sum", "one")], "t", rows_per_chunk=1_000)
    wrong = scanned.where(F.col("n") != F.when(F.col("t") == 10**12, 20_000).otherwise(F.col("t")))
    assert (scanned.count(), wrong.count()) == (20_000, 0)


def test_group_sizes_take_one_pass(spark):
    """One pass to size the groups, null keys and repeated rows included, and one to scan them."""
    rows = [(None, 1), (None, 2), ("k", 1), ("k", 1), ("k", 3)]
    df, read = counting_reads(spark.createDataFrame(rows, "k string, t long"))
    out = ordered_scan(df, ["k"], ["t"], [Running("n", "sum", "t")], "t", distinct=True)
    assert rows_of(out, "k", "t", "n") == [("k", 1, 1), ("k", 3, 4), (None, 1, 1), (None, 2, 3)]
    assert read.value == 2 * len(rows)
    empty = ordered_scan(df.limit(0), ["k"], ["t"], [Running("n", "sum", "t")], "t")
    assert empty.collect() == []


def test_tasks_follow_the_number_of_rows(spark):
    scan = lambda df, chunk: ordered_scan(df, ["k"], ["t"], [Running("n", "sum", "t")], split_on="t", rows_per_chunk=chunk)
    light = spark.range(1000).selectExpr("id % 100 as k", "id as t")
    heavy = light.unionByName(spark.range(1000, 1200).selectExpr("7L as k", "id as t"))
    for df in (light, heavy):
        found = scan(df, 50)
        assert found.rdd.getNumPartitions() >= df.count() // 50
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, scan(df, 1 << 20).collect()))
