from pyspark.sql import functions as F

from keyflow.sources import decode_wire, generate_records, kafka_sink_frame, route_by_topic
from keyflow.sources.sinks import read_sink
from keyflow.session import new_run_dir


def test_generate_records_shape(spark):
    df = generate_records(spark, 1000, base_ms=1_700_000_000_000)
    assert df.count() == 5000
    row = df.where((F.col("topic") == "input-c") & (F.col("key") == "42")).collect()[0]
    assert row.value == "c_42_1700000000042"
    # Every key lands in one partition number in all five topics.
    assert df.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0


def test_kafka_shaped_round_trip(spark):
    # A Kafka-source-shaped frame made up for the test, with a bad byte, a
    # tombstone and a null key.
    rows = [
        (b"k1", b"a\xff", "input-a", 0, 1, 0, None),
        (None, b"v", "input-a", 3, 2, 0, None),
        (b"k2", None, "input-c", 1, 3, 0, None),
    ]
    df = spark.createDataFrame(
        [(k, v, t, p, o, None, tt, h) for k, v, t, p, o, tt, h in rows],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>",
    ).withColumn("timestamp", F.timestamp_millis(F.lit(1_700_000_000_123)))
    decoded = decode_wire(df)
    got = {r.offset: (r.topic, r.key, r.value) for r in decoded.collect()}
    assert got == {1: ("input-a", "k1", "a\ufffd"), 2: ("input-a", None, "v"), 3: ("input-c", "k2", None)}
    out = kafka_sink_frame(decoded)
    first = out.where(F.col("key") == F.lit(b"k1")).collect()[0]
    assert first.value == "a\ufffd".encode()
    assert first.headers[0].value == b"1700000000123"


def test_route_by_topic_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("t1", 0, 1, "k", None), ("t1", 0, 2, None, "v"), ("t2", 1, 1, "k", "x")],
        "topic string, partition int, offset long, key string, value string",
    )
    root = new_run_dir(spark, "test_route")
    route_by_topic(df, root)
    t1 = read_sink(spark, f"{root}/topic=t1", df.drop("topic").schema)
    assert sorted((r.offset, r.key, r.value) for r in t1.collect()) == [(1, "k", None), (2, None, "v")]


def test_command_line_runs_a_job(spark, tables_root, tmp_path):
    from keyflow.__main__ import main

    out = str(tmp_path / "snapshot")
    main(["table_snapshot", f"{tables_root}/odd", "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_command_line_passes_parameters(spark, tables_root, tmp_path):
    from keyflow.__main__ import main

    out = str(tmp_path / "filtered")
    main(["stream_filter", f"{tables_root}/odd", "--param", "needle=1", "--output", out])
    values = [r.value for r in spark.read.parquet(out).collect()]
    assert values and all("1" in v for v in values)


def test_kafka_reader_options_start_from_the_earliest_record():
    from keyflow.sources import kafka_source_options

    opts = kafka_source_options("broker-1:9092,broker-2:9092", ["input-a", "input-b"])
    assert opts["subscribe"] == "input-a,input-b"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert opts["includeHeaders"] == "true"
