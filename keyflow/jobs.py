"""Ready-to-run batch jobs over a folder of exported tables.

Every job takes a ``SparkSession`` and the folder that holds the exported
tables (``input_a.parquet`` ... ``input_e.parquet``, ``wire_log.parquet``) and
returns a DataFrame.  Jobs that publish output topics write them under a fresh
run folder inside the cluster's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis, trimmed_utf16_length, upper_full, wrap_int32
from keyflow.operators.aggregates import running_reduce
from keyflow.operators.joins import windowed_join as join_within_window
from keyflow.operators.streams import keep_containing, map_values
from keyflow.operators.tables import changelog, snapshot, snapshot_as_of
from keyflow.plans import exports, lanes, output_lag, primary, retries, topic_health
from keyflow.session import new_run_dir, table_path
from keyflow.sources.sinks import (
    OUTPUT_SCHEMA,
    POSITIONED_SCHEMA,
    as_sink_rows,
    count_by_topic,
    from_sink_rows,
    publish,
    read_published,
    route_by_topic as write_routed,
    write_folders,
)
from keyflow.sources.topics import INPUT_TOPICS, distinct_records, read_topic
from keyflow.sources.wire import WIRE_RECORD_ID, decode_wire, read_wire
from keyflow.streaming.ledger import Ledger

# Default time for the as-of snapshot job: 2024-03-15T00:00:00Z.
DEFAULT_AS_OF_MS = 1_710_460_800_000


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An exported input topic by table name (``input_a`` ...)."""
    return read_topic(spark, table_path(tables_dir, name))


def input_topics(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five input topics by topic name (``input-a`` ...)."""
    return {name: topic(spark, tables_dir, table) for name, table in INPUT_TOPICS.items()}


def _records(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "key", "value", epoch_millis("ts").alias("ts_ms"))


# ---------------------------------------------------------------- sources


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream B as records, one row per record, nothing filtered."""
    return _records(distinct_records(topic(spark, tables_dir, "input_b")))


def decode_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw connector records decoded to string records."""
    wire = read_wire(spark, table_path(tables_dir, "wire_log")).drop("headers")
    decoded = decode_wire(distinct_records(wire, record_id=WIRE_RECORD_ID))
    return decoded.select(
        "topic", "partition", "offset", "key", "value",
        epoch_millis("ts").alias("ts_ms"), "timestamp_type",
    )


def route_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode raw records and write each under its topic's folder; report
    records and null values written per topic (read back from the folders)."""
    wire = read_wire(spark, table_path(tables_dir, "wire_log")).drop("headers")
    decoded = decode_wire(distinct_records(wire, record_id=WIRE_RECORD_ID))
    root = new_run_dir(spark, "route_by_topic")
    write_routed(decoded.select("topic", "partition", "offset", "key", "value", "ts"), root)
    written = spark.read.schema(decoded.drop("timestamp_type").schema).parquet(root)
    return count_by_topic(written)


def sink_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append table C's records to a sink folder and read them back."""
    recs = _records(distinct_records(topic(spark, tables_dir, "input_c")))
    path = new_run_dir(spark, "sink_round_trip") + "/sink"
    publish(recs, path, POSITIONED_SCHEMA)
    return read_published(spark, path, POSITIONED_SCHEMA)


# ---------------------------------------------------------------- streams


def stream_filter(spark: SparkSession, tables_dir: str, needle: str = "1") -> DataFrame:
    """Records of stream A whose value contains ``needle``, unchanged."""
    return _records(distinct_records(keep_containing(topic(spark, tables_dir, "input_a"), needle)))


def stream_map_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of stream B with its value upper-cased."""
    return _records(map_values(distinct_records(topic(spark, tables_dir, "input_b")), upper_full))


def filter_and_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both filter-and-normalize lanes, each written to its own output topic;
    returns the two outputs read back with their topic names."""
    outs = lanes.filter_and_normalize(
        topic(spark, tables_dir, "input_a"), topic(spark, tables_dir, "input_b")
    )
    run = new_run_dir(spark, "filter_and_normalize")
    result = None
    for name, df in outs.items():
        publish(df, f"{run}/{name}", POSITIONED_SCHEMA)
        back = read_published(spark, f"{run}/{name}", POSITIONED_SCHEMA)
        back = back.select(F.lit(name).alias("topic"), *back.columns)
        result = back if result is None else result.unionByName(back)
    return result


def stream_tap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of the filter-and-normalize lanes, written to a side table
    and read back."""
    audit = lanes.stream_tap_audit(
        topic(spark, tables_dir, "input_a"), topic(spark, tables_dir, "input_b")
    )
    path = new_run_dir(spark, "stream_tap_audit") + "/audit"
    audit.write.mode("append").parquet(path)
    return spark.read.schema(audit.schema).parquet(path)


def trimmed_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record of stream E, the trimmed length the running total adds."""
    return primary.trimmed_lengths(topic(spark, tables_dir, "input_e"))


def latest_event_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream A reduced to each key's latest non-null value (by log
    position), latest time and greatest offset."""
    a = topic(spark, tables_dir, "input_a").where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    # One aggregate: the record with the greatest (offset, partition) gives
    # the value and the greatest offset; the latest time is a separate max.
    # Both combine map-side, so a hot key costs one row per task.
    latest = a.groupBy("key").agg(
        F.max(F.struct("offset", "partition", "value")).alias("_last"),
        F.max(epoch_millis("ts")).alias("ts_ms"),
    )
    return latest.select("key", F.col("_last.value").alias("value"), "ts_ms", F.col("_last.offset").alias("offset"))


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trimmed length, record count, latest time and offset per E key."""
    return primary.length_totals(topic(spark, tables_dir, "input_e"))


def running_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trimmed-length totals of stream E, written to output-c."""
    out = primary.running_length(topic(spark, tables_dir, "input_e"))
    path = new_run_dir(spark, "running_length") + "/output-c"
    publish(out, path, POSITIONED_SCHEMA)
    return read_published(spark, path, POSITIONED_SCHEMA)


# ---------------------------------------------------------------- tables


def table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of table C."""
    return snapshot(changelog(topic(spark, tables_dir, "input_c"))).select(
        "key", "value", epoch_millis("ts").alias("ts_ms"), "offset"
    )


def table_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Contents of table D as of event time ``as_of_ms``."""
    return snapshot_as_of(changelog(topic(spark, tables_dir, "input_d")), as_of_ms).select(
        "key", "value", epoch_millis("ts").alias("ts_ms"), "offset"
    )


def table_changelog_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table C's upsert log as a changelog, null keys removed."""
    return _records(distinct_records(changelog(topic(spark, tables_dir, "input_c"))))


def filtered_table_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table C's changelog after the filter and upper-casing of the flagship
    job: failing updates become deletes."""
    log = primary.enrichment_table(topic(spark, tables_dir, "input_c"))
    return _records(distinct_records(log))


def filtered_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of the filtered, upper-cased table C."""
    log = primary.enrichment_table(topic(spark, tables_dir, "input_c"))
    return snapshot(log).select("key", "value", epoch_millis("ts").alias("ts_ms"), "offset")


def table_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table D's changes, upper-cased, written to output-b."""
    out = primary.table_changelog(topic(spark, tables_dir, "input_d"))
    path = new_run_dir(spark, "table_changelog") + "/output-b"
    publish(out, path, POSITIONED_SCHEMA)
    return read_published(spark, path, POSITIONED_SCHEMA)


# ---------------------------------------------------------------- joins


def windowed_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of A and B records of one key at most an hour apart, values
    concatenated unchanged (no value filter)."""
    a = topic(spark, tables_dir, "input_a").where(F.col("value").isNotNull())
    b = topic(spark, tables_dir, "input_b").where(F.col("value").isNotNull())
    pairs = join_within_window(a, b)
    return pairs.select(
        "a_partition", "a_offset", "b_partition", "b_offset", "key",
        F.concat("a_value", "b_value").alias("value"),
        F.greatest("a_ts_ms", "b_ts_ms").alias("ts_ms"),
    )


def correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage of the flagship job, written to an intermediate folder
    that the second stage reads; returns the folder's contents."""
    pairs = primary.correlated_pairs(
        topic(spark, tables_dir, "input_a"), topic(spark, tables_dir, "input_b")
    )
    path = new_run_dir(spark, "correlated_pairs") + "/pairs"
    pairs.write.mode("append").parquet(path)
    return spark.read.schema(pairs.schema).parquet(path)


def correlate_and_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship job, written to output-a; returns output-a."""
    run = new_run_dir(spark, "correlate_and_enrich")

    def keep_pairs(pairs: DataFrame) -> DataFrame:
        pairs.write.mode("append").parquet(f"{run}/pairs")
        return spark.read.schema(pairs.schema).parquet(f"{run}/pairs")

    out = primary.correlate_and_enrich(
        topic(spark, tables_dir, "input_a"),
        topic(spark, tables_dir, "input_b"),
        topic(spark, tables_dir, "input_c"),
        materialize=keep_pairs,
    )
    path = f"{run}/output-a"
    publish(out, path, OUTPUT_SCHEMA)
    return read_published(spark, path, OUTPUT_SCHEMA)


def stream_table_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B events enriched with table D's value as of each event's time."""
    return primary.stream_table_join(
        topic(spark, tables_dir, "input_b"), topic(spark, tables_dir, "input_d")
    )


# ---------------------------------------------------------------- application


STAGES = (
    "Incoming streamA",
    "Processed streamA",
    "Incoming streamB",
    "Processed streamB",
    "Outgoing topic A joinStream_A_B_C record",
    "Outgoing topic B from kTable D",
    "Incoming streamE",
    "Outgoing topic C stream_E record",
)


def run_primary_app(spark: SparkSession, tables_dir: str, run_dir: str, observe: bool = False) -> dict[str, Ledger]:
    """Compute and write output-a, output-b and output-c under ``run_dir``.

    Every output has a ledger and counts as written from its one commit on.  Called
    again with the ``run_dir`` of a run that was stopped, only outputs without a
    commit are computed.  Returns the ledgers.

    With ``observe`` every labelled stage carries a Spark observation that counts
    its records while the outputs are written; the commits keep the counts.
    """
    a, b, c, d, e = (topic(spark, tables_dir, f"input_{t}") for t in "abcde")

    def output_a(counted) -> DataFrame:
        if not observe:
            return primary.correlate_and_enrich(a, b, c)
        lanes = [
            counted(primary.normalized_lane(counted(distinct_records(df), STAGES[i])), STAGES[i + 1]).where(F.col("key").isNotNull())
            for df, i in ((a, 0), (b, 2))
        ]
        pairs = primary.pair_rows(join_within_window(*lanes, distinct=False))
        return counted(primary.enrich_pairs(pairs.checkpoint(), c), STAGES[4])

    def output_b(counted) -> DataFrame:
        return counted(primary.table_changelog(d), STAGES[5])

    def output_c(counted) -> DataFrame:
        if not observe:
            return primary.running_length(e)
        lengths = counted(distinct_records(e), STAGES[6]).select("partition", "offset", "ts", "key", trimmed_utf16_length("value").alias("n"))
        running = running_reduce(lengths, "n", distinct=False)
        return counted(running.select("key", wrap_int32("total").cast("string").alias("value"), "ts_ms"), STAGES[7])

    def write(name: str, build) -> Ledger:
        ledger, observations = Ledger(spark, f"{run_dir}/{name}"), {}

        def counted(df: DataFrame, stage: str) -> DataFrame:
            if not observe:
                return df
            observations[stage] = Observation(f"stage_{STAGES.index(stage)}")
            return df.observe(observations[stage], F.count(F.lit(1)).alias("records"))

        if ledger.batch_id < 0:
            ledger.begin(0)
            ledger.add("output", as_sink_rows(build(counted), OUTPUT_SCHEMA))
            ledger.numbers = {stage: o.get["records"] for stage, o in observations.items()}
            ledger.commit()
        return ledger

    # The three parts share nothing, so their jobs are submitted together and
    # the scheduler interleaves their tasks.
    parts = {"output-a": output_a, "output-b": output_b, "output-c": output_c}
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        done = {name: pool.submit(write, name, build) for name, build in parts.items()}
        return {name: f.result() for name, f in done.items()}


def primary_app(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the primary application and return its three outputs, labelled by topic.

    A run that was stopped goes on when it is called with the same ``run_dir``."""
    outputs = run_primary_app(spark, tables_dir, run_dir or new_run_dir(spark, "primary_app"))
    a, b, c = (
        from_sink_rows(ledger.read("output", OUTPUT_SCHEMA)).select(F.lit(name).alias("topic"), "key", "value", "ts_ms")
        for name, ledger in outputs.items()
    )
    return a.unionByName(b).unionByName(c)


def stage_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records through each labelled stage, counted by observations while the
    primary application writes its outputs."""
    outputs = run_primary_app(spark, tables_dir, new_run_dir(spark, "stage_record_counts"), observe=True)
    counts = {stage: n for ledger in outputs.values() for stage, n in ledger.numbers.items()}
    return spark.createDataFrame([(stage, counts[stage]) for stage in STAGES], "stage string, records bigint")


# ---------------------------------------------------------------- topic health


def key_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.key_activity_profile(input_topics(spark, tables_dir))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.partition_offset_summary(input_topics(spark, tables_dir))


def key_partition_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.key_partition_violations(input_topics(spark, tables_dir))


def late_arrivals_by_partition(spark: SparkSession, tables_dir: str, bound_ms: int = 9_000_000) -> DataFrame:
    return topic_health.late_arrivals_by_partition(input_topics(spark, tables_dir), bound_ms)


def join_fanout_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.join_fanout_by_key(
        topic(spark, tables_dir, "input_a"), topic(spark, tables_dir, "input_b")
    )


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.hot_keys(input_topics(spark, tables_dir))


def live_key_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.live_key_estimate(input_topics(spark, tables_dir))


def wire_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid UTF-8 keys and values per topic of the raw connector records."""
    return topic_health.wire_decode_errors(read_wire(spark, table_path(tables_dir, "wire_log")))


def catalog_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported input topics checked against the topic catalog."""
    catalog = spark.read.parquet(table_path(tables_dir, "topic_catalog"))
    return topic_health.catalog_conformance(catalog, input_topics(spark, tables_dir))


def output_topic_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output topic and partition, how far the published records' event time
    trails that of their inputs; the pairs are written to an intermediate folder."""
    topics = input_topics(spark, tables_dir)
    return output_lag.output_topic_lag(topics, correlated_pairs(spark, tables_dir))


def enrichment_miss_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per correlated pair of the flagship job, why it was or was not
    enriched with table C's value; the pairs are written to an intermediate
    folder first, as in the flagship job."""
    return primary.enrichment_miss_reasons(correlated_pairs(spark, tables_dir), topic(spark, tables_dir, "input_c"))


def trace_input_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per A and B record, the flagship output rows it led to or the stage at
    which it was lost; the pairs are written to an intermediate folder first."""
    pairs = correlated_pairs(spark, tables_dir)
    a, b, c = (topic(spark, tables_dir, t) for t in ("input_a", "input_b", "input_c"))
    return primary.trace_input_records(a, b, pairs, c)


def key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that fail to meet in joins because of outer white space or leading zeros."""
    return topic_health.key_variants(input_topics(spark, tables_dir))


def table_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every key of tables C and D with the version that replaced each."""
    topics = input_topics(spark, tables_dir)
    return topic_health.table_version_history({t: topics[t] for t in topic_health.TABLE_TOPICS})


def producer_retry_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with records that the producer wrote twice, and what the outputs owe to them."""
    return retries.producer_retry_impact(input_topics(spark, tables_dir))


# ---------------------------------------------------------------- exports


def _in_folders(df: DataFrame, job: str, *by: str) -> DataFrame:
    """Write a job's result with one folder per value of ``by``; returns what was written."""
    root = new_run_dir(df.sparkSession, job)
    write_folders(df, root, *by)
    return df.sparkSession.read.schema(df.schema).parquet(root).select(*df.columns)


def daily_table_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes of tables C and D per UTC day, one folder per topic
    and day, for systems that load once a day."""
    topics = input_topics(spark, tables_dir)
    deltas = exports.daily_table_deltas({t: topics[t] for t in topic_health.TABLE_TOPICS})
    return _in_folders(deltas, "daily_table_deltas", "topic", "day")


def reload_topics(spark: SparkSession, tables_dir: str, partitions: int = 150) -> DataFrame:
    """The five topics placed for a new cluster with ``partitions`` partitions per topic,
    one folder per topic."""
    return _in_folders(exports.reload_topics(input_topics(spark, tables_dir), partitions), "reload_topics", "topic")


def events_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All A, B and E events with their key's C value, D value and E total at that time."""
    return exports.events_with_context(input_topics(spark, tables_dir))
