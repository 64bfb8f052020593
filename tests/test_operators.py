"""Hand-built cases for the stream, table and join operators."""

from pyspark.sql import functions as F

from helpers import records, rows_of, sorted_rows
from keyflow.operators.joins import windowed_join
from keyflow.operators.tables import changelog, snapshot
from keyflow.plans import lanes, primary


def test_lanes_keep_null_keys_and_drop_null_values(spark):
    a = records(spark, [["k1", "a_1", 1], ["k2", "a_2", 2], ["k3", None, 3], [None, "a_10", 4], ["k4", "", 5]])
    out = lanes.lane_output(a, "output-a")
    assert rows_of(out, "key", "value", "ts_ms") == sorted_rows([("k1", "A_1", 1), (None, "A_10", 4)])


def test_lane_drops_redelivered_copies(spark):
    a = records(spark, [["k", "a1", 1, 3, 7], ["k", "a1", 1, 3, 7], ["k", "a1", 1, 3, 8]])
    assert lanes.lane_output(a, "output-a").count() == 2


def test_windowed_join_bounds_duplicates_and_null_keys(spark):
    a = records(spark, [["k", "a1", 3600001], ["dup", "a1", 1], ["dup", "a1", 1], [None, "a1", 1], ["alone", "a1", 1]])
    b = records(spark, [["k", "b1under", 0], ["k", "b1lo", 1], ["k", "b1hi", 7200001], ["k", "b1over", 7200002],
                        ["dup", "b1", 5], [None, "b1", 1]], start_ms=0)
    b = b.withColumn("partition", F.lit(1))
    pairs = windowed_join(a, b)
    got = rows_of(pairs.select("key", F.concat("a_value", "b_value").alias("v"),
                               F.greatest("a_ts_ms", "b_ts_ms").alias("t")), "key", "v", "t")
    # The two "dup" A rows are distinct records (offsets 1 and 2).
    assert got == sorted_rows([("k", "a1b1lo", 3600001), ("k", "a1b1hi", 7200001), ("dup", "a1b1", 5), ("dup", "a1b1", 5)])


def test_windowed_join_small_buckets_give_same_pairs(spark):
    import random

    rng = random.Random(7)
    rows_a = [[f"k{rng.randint(0, 3)}", f"a{i}", rng.randint(0, 20_000_000)] for i in range(300)]
    rows_b = [[f"k{rng.randint(0, 3)}", f"b{i}", rng.randint(0, 20_000_000)] for i in range(300)]
    a, b = records(spark, rows_a), records(spark, rows_b)
    expected = sorted_rows(
        (ka, va, vb) for ka, va, ta in rows_a for kb, vb, tb in rows_b if ka == kb and abs(ta - tb) <= 3_600_000
    )
    for bucket in (3_600_000, 5_000_000, 40_000_000):
        got = rows_of(windowed_join(a, b, bucket_ms=bucket), "key", "a_value", "b_value")
        assert got == expected


def test_table_lookup_cases(spark):
    # Each key names its case; the tie goes to the higher offset.
    rows = [["c", "hit", "c1old", 1], ["a", "hit", "a1", 10], ["c", "hit", "c1new", 15], ["b", "hit", "b1", 20],
            ["c", "hit", "c1future", 30], ["a", "tie", "a1", 10], ["b", "tie", "b1", 20], ["c", "tie", "c1x", 20],
            ["c", "tie", "c1y", 20], ["a", "early", "a1", 10], ["b", "early", "b1", 20], ["c", "early", "c1", 21],
            ["c", "deleted", "c1", 1], ["c", "deleted", None, 2], ["a", "deleted", "a1", 10], ["b", "deleted", "b1", 20],
            ["c", "filtered", "c1", 1], ["c", "filtered", "c2", 2], ["a", "filtered", "a1", 10], ["b", "filtered", "b1", 20]]
    def topic(name):
        return records(spark, [[k, v, t, 0, i] for i, (tp, k, v, t) in enumerate(rows) if tp == name])
    out = primary.correlate_and_enrich(topic("a"), topic("b"), topic("c"))
    assert rows_of(out, "key", "value", "ts_ms") == sorted_rows([("hit", "A1B1C1NEW", 20), ("tie", "A1B1C1Y", 20)])


def test_table_changelog_and_snapshot(spark):
    d = records(spark, [["k1", "x", 10], ["k1", "y", 5], ["k2", "z", 1], ["k2", None, 2], [None, "n", 3],
                        ["k3", "p", 1], ["k3", None, 2], ["k3", "q", 3]])
    changes = primary.table_changelog(d)
    assert rows_of(changes, "key", "value", "ts_ms", "offset") == sorted_rows(
        [("k1", "X", 10, 0), ("k1", "Y", 5, 1), ("k2", "Z", 1, 2), ("k2", None, 2, 3),
         ("k3", "P", 1, 5), ("k3", None, 2, 6), ("k3", "Q", 3, 7)])
    snap = snapshot(changelog(d))
    assert rows_of(snap, "key", "value") == [("k1", "y"), ("k3", "q")]


def test_running_length_cases(spark):
    e = records(spark, [["k", " ab ", 10], ["k", None, 20], ["k", "\t c\r\n", 15], ["k", "\U0001F600", 30],
                        ["k", "\u00a0a\u00a0", 40], [None, "zzz", 50], ["j", "", 60]])
    out = primary.running_length(e)
    assert rows_of(out, "key", "value", "ts_ms") == sorted_rows(
        [("k", "2", 10), ("k", "2", 20), ("k", "3", 20), ("k", "5", 30), ("k", "8", 40), ("j", "0", 60)])


def test_stream_table_join_sees_versions_at_event_time(spark):
    b = records(spark, [["k", "e1", 10], ["k", "e2", 25], ["gone", "e3", 10], [None, "e4", 10], ["k", None, 30]])
    d = records(spark, [["k", "v1", 5], ["k", "v2", 20], ["k", "v3", 40], ["gone", "g", 1], ["gone", None, 5]])
    out = primary.stream_table_join(b, d)
    assert rows_of(out, "key", "value", "ts_ms") == [("k", "e1v1", 10), ("k", "e2v2", 25)]


def test_hot_time_bucket_of_the_windowed_join_is_split(spark):
    from pyspark.sql import functions as F

    from keyflow.operators.joins import windowed_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 40_000, 1, 8).select(
            F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_millis("id").alias("ts"),
            F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string")).alias("key"),
            F.sha2(F.col("id").cast("string"), 256).alias("value"),
        )
        pairs = windowed_join(rows, rows.where("offset % 4000 = 1"), within_ms=3_600_000)
        assert pairs.where("key = 'hot'").count() == 30_000 * 10
        counted = pairs.groupBy().agg(F.count("a_value"))
        counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
