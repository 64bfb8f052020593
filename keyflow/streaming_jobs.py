"""Ready-to-run continuous jobs over a folder of exported tables.

Each job reads its topics as streams, runs until every available file is
processed (``availableNow``), and returns what its sink holds.  Sinks and
checkpoints live in a fresh run folder under the cluster's shared checkpoint
folder.  Jobs that take a ``run_dir`` resume when they are called again with the
same folder: they process only what has arrived since, and return everything
that their sink holds.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyflow.functions.text import audit_line, epoch_millis, wrap_int32
from keyflow.operators.tables import changelog, latest_per_key
from keyflow.plans import primary
from keyflow.jobs import DEFAULT_AS_OF_MS, STAGES, run_primary_app, topic
from keyflow.session import new_run_dir
from keyflow.sources.sinks import OUTPUT_SCHEMA, count_by_topic
from keyflow.sources.topics import RECORD_SCHEMA, with_ts_ms
from keyflow.sources.wire import WIRE_SCHEMA, decode_wire
from keyflow.streaming import flows
from keyflow.streaming.incremental import (
    PAIR_ID,
    RECORD_ID,
    TOTALS_SCHEMA,
    hold_back,
    labelled,
    latest_change,
    lookup_changes,
    new_lengths,
    new_pairs,
    of_topic,
    running_totals,
    standing_answers,
    sum_lengths,
)
from keyflow.streaming.ledger import FIRST_RUN, Ledger, first_deliveries, run_first, start_steps
from keyflow.streaming.runner import (
    finish,
    latest_changes,
    start_append,
    start_changes,
    stream_files,
    stream_table,
    use_rocksdb_state,
)

PAIRS_SCHEMA = StructType(
    [
        StructField("a_partition", IntegerType()),
        StructField("a_offset", LongType()),
        StructField("b_partition", IntegerType()),
        StructField("b_offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("ts_ms", LongType()),
        StructField("ts", TimestampType()),
    ]
)


def topic_stream(
    spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An exported input topic followed as a stream.  ``max_files_per_trigger``
    bounds each micro-batch, and with it the rows one key's state call sees."""
    return stream_table(spark, tables_dir, table, RECORD_SCHEMA, max_files_per_trigger)


def _start(spark: SparkSession, job: str, run_dir: str | None = None) -> str:
    """Prepare a job; returns ``run_dir``, or a fresh folder where it is None."""
    use_rocksdb_state(spark)
    return run_dir.rstrip("/") if run_dir else new_run_dir(spark, job)


PUBLISHED = "partition int, offset bigint, key string, value string, ts_ms bigint"


def _start_publishing(stream: DataFrame, build: Callable[[DataFrame], DataFrame], run: str, name: str) -> tuple[StreamingQuery, Ledger]:
    """Start to publish what ``build`` makes of every record once, as the ledger's
    table ``output``.  The stream has a topic, partition and offset."""
    ledger = Ledger(stream.sparkSession, f"{run}/{name}")
    step = lambda ledger, rows: ledger.add("output", build(first_deliveries(ledger, rows)))
    return start_steps(stream, ledger, step, f"{run}/checkpoints/{name}", name), ledger


# ---------------------------------------------------------------- changelogs and tables


def table_changelog_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Table D's upper-cased changes appended to output-b as they arrive."""
    run = _start(spark, "table_changelog_stream", run_dir)
    stream = labelled({"input_d": topic_stream(spark, tables_dir, "input_d")})
    query, output = _start_publishing(stream, primary.table_changelog, run, "output-b")
    finish(query)
    return output.read("output", PUBLISHED)


def table_snapshot_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Table C's current record per key, emitted as it changes; returns the
    last emission per key (deletes as null values)."""
    run = _start(spark, "table_snapshot_stream", run_dir)
    latest = flows.table_latest(topic_stream(spark, tables_dir, "input_c"))
    finish(start_changes(latest, f"{run}/changes", f"{run}/checkpoints/changes", "table_snapshot"))
    return latest_changes(spark, f"{run}/changes", latest.schema)


#: What a table keeps of its log: each key's last record, deletes included.
LATEST_SCHEMA = "key string, offset bigint, partition int, value string, ts timestamp"
#: The application's live tables: the topic each follows and its schema.
LIVE_TABLES = {
    "ktable-C-store": ("input_c", LATEST_SCHEMA),
    "ktable-D-store": ("input_d", LATEST_SCHEMA),
    "reducer-E-store": ("input_e", TOTALS_SCHEMA),
}


def _combined(store: str):
    return sum_lengths if LIVE_TABLES[store][1] == TOTALS_SCHEMA else latest_per_key


def live_table(ledger: Ledger, store: str) -> DataFrame:
    """A live table as of the last micro-batch, one row per key; deletes included."""
    return _combined(store)(ledger.read(store, LIVE_TABLES[store][1]))


def _as_values(store: str, rows: DataFrame) -> DataFrame:
    """Live rows of a table as ``key, value, ts_ms, offset``."""
    if _combined(store) is sum_lengths:
        return rows.select("key", wrap_int32("total").cast("string").alias("value"), "ts_ms", "offset")
    return rows.where(F.col("value").isNotNull()).select("key", "value", epoch_millis("ts").alias("ts_ms"), "offset")


def follow_tables(
    spark: SparkSession,
    tables_dir: str,
    run: str,
    stores: tuple[str, ...],
    refresh: Callable[[Ledger], None],
    max_files_per_trigger: int | None = None,
) -> Ledger:
    """Keep live tables up to date until the available input is read.

    A micro-batch adds one row for each key it touches, and the ledger merges such
    rows as they add up, so reading a table costs as much as it has keys.
    ``refresh`` is called after every micro-batch."""
    ledger = Ledger(spark, f"{run}/tables")

    def step(ledger: Ledger, rows: DataFrame) -> None:
        for store in stores:
            new = of_topic(rows, LIVE_TABLES[store][0])
            if _combined(store) is sum_lengths:
                new = new_lengths(first_deliveries(ledger, new.withColumn("topic", F.lit(store))))
            else:
                new = latest_per_key(changelog(new))
            ledger.add(store, new, _combined(store))

    topics = {table: topic_stream(spark, tables_dir, table, max_files_per_trigger) for table in (LIVE_TABLES[s][0] for s in stores)}
    finish(start_steps(labelled(topics), ledger, step, f"{run}/checkpoints/tables", "live_tables", after_batch=lambda: refresh(ledger)))
    refresh(ledger)
    return ledger


def _live_view(spark: SparkSession, tables_dir: str, job: str, stores, name: str, run_dir: str | None, shown, **options) -> DataFrame:
    """Follow tables and keep view ``name`` on what ``shown`` makes of the ledger.

    The view is replaced after every micro-batch, so whoever queries it while the
    job runs sees the newest values."""
    run = _start(spark, job, run_dir)
    follow_tables(spark, tables_dir, run, stores, lambda ledger: shown(ledger).createOrReplaceTempView(name), **options)
    return spark.table(name)


def materialize_table(
    spark: SparkSession, tables_dir: str, name: str = "table_d_current", run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep table D's current values up to date and expose the live keys as view
    ``name``."""
    store = "ktable-D-store"
    shown = lambda ledger: _as_values(store, live_table(ledger, store))
    return _live_view(spark, tables_dir, "materialize_table", (store,), name, run_dir, shown, max_files_per_trigger=max_files_per_trigger)


def live_key_state(
    spark: SparkSession, tables_dir: str, name: str = "key_state", run_dir: str | None = None
) -> DataFrame:
    """Each key's current C value, current D value and E length total in one
    view ``name``, kept up to date while the three topics are read."""

    def shown(ledger: Ledger) -> DataFrame:
        c, d, e = (live_table(ledger, store) for store in LIVE_TABLES)
        state = c.select("key", F.col("value").alias("c_value")).join(d.select("key", F.col("value").alias("d_value")), "key", "full")
        state = state.join(e.select("key", wrap_int32("total").alias("e_total")), "key", "full")
        return state.dropna("all", subset=["c_value", "d_value", "e_total"])

    return _live_view(spark, tables_dir, "live_key_state", tuple(LIVE_TABLES), name, run_dir, shown)


def compact_live_tables(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Follow tables C and D and the totals of E, then merge each into one stored row
    per live key: ``store, key, value, ts_ms, offset``.

    Each table is a view under its store's name with ``_`` for ``-``.  Readers of the
    earlier folders see the same rows; the merged ones count from the commit on."""
    run = _start(spark, "compact_live_tables", run_dir)

    def refresh(ledger: Ledger) -> None:
        for store in LIVE_TABLES:
            _as_values(store, live_table(ledger, store)).createOrReplaceTempView(store.replace("-", "_"))

    ledger = follow_tables(spark, tables_dir, run, tuple(LIVE_TABLES), refresh)
    stored = [ledger.replace(store, live_table(ledger, store)) for store in LIVE_TABLES]
    ledger.commit()
    refresh(ledger)
    parts = [_as_values(store, rows).select(F.lit(store).alias("store"), "*") for store, rows in zip(LIVE_TABLES, stored)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- totals


def running_length_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each E key's running trimmed-length total, emitted to output-c as it
    changes; returns the last total emitted per key."""
    run = _start(spark, "running_length_stream", run_dir)
    ledger = Ledger(spark, f"{run}/output-c")
    last = latest_change(("key",))

    def step(ledger: Ledger, rows: DataFrame) -> None:
        new = ledger.add("totals", new_lengths(first_deliveries(ledger, rows)), sum_lengths)
        changed = sum_lengths(ledger.read("totals", TOTALS_SCHEMA).join(new.select("key"), "key", "left_semi"))
        values = changed.select("key", wrap_int32("total").cast("string").alias("value"), "ts_ms", "offset")
        ledger.add("output", values.withColumn("batch", F.lit(ledger.batch_id).cast("bigint")), last)

    stream = labelled({"input_e": topic_stream(spark, tables_dir, "input_e")})
    finish(start_steps(stream, ledger, step, f"{run}/checkpoints/output-c", "running_length"))
    emitted = ledger.read("output", "key string, value string, ts_ms bigint, offset bigint, batch bigint")
    return last(emitted).drop("batch")


def materialize_length_totals(
    spark: SparkSession, tables_dir: str, name: str = "length_totals", run_dir: str | None = None
) -> DataFrame:
    """The reduce state of the running-length job as view ``name``."""
    store = "reducer-E-store"
    shown = lambda ledger: live_table(ledger, store).withColumn("total", wrap_int32("total"))
    return _live_view(spark, tables_dir, "materialize_length_totals", (store,), name, run_dir, shown)


# ---------------------------------------------------------------- lanes and mirrors


def _two_lanes(spark, tables_dir, job: str, build, run_dir: str | None) -> DataFrame:
    run = _start(spark, job, run_dir)
    lanes = {}
    for table, out in (("input_a", "output-a"), ("input_b", "output-b")):
        stream = labelled({table: topic_stream(spark, tables_dir, table)})
        lanes[out] = _start_publishing(stream, build, run, out)
    finish(*(query for query, _ in lanes.values()))
    columns = ["partition", "offset", "key", "value", "ts_ms"]
    a, b = (ledger.read("output", PUBLISHED).select(F.lit(out).alias("topic"), *columns) for out, (_, ledger) in lanes.items())
    return a.unionByName(b)


def filter_and_normalize_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The two filter-and-normalize lanes as two queries with their own
    checkpoints."""
    lane = lambda rows: with_ts_ms(primary.normalized_lane(rows)).select("partition", "offset", "key", "value", "ts_ms")
    return _two_lanes(spark, tables_dir, "filter_and_normalize_stream", lane, run_dir)


def mirror_topics(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Copy A to output-a and B to output-b as two independent queries."""
    copy = lambda rows: with_ts_ms(rows).select("partition", "offset", "key", "value", "ts_ms")
    return _two_lanes(spark, tables_dir, "mirror_topics", copy, run_dir)


# ---------------------------------------------------------------- raw records


def decode_wire_records_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Raw connector records decoded continuously from the earliest record."""
    run = _start(spark, "decode_wire_records_stream", run_dir)
    wire = stream_table(spark, tables_dir, "wire_log", WIRE_SCHEMA).drop("headers")
    decode = lambda rows: with_ts_ms(decode_wire(rows)).select("topic", "partition", "offset", "key", "value", "ts_ms", "timestamp_type")
    query, output = _start_publishing(wire, decode, run, "decoded")
    finish(query)
    return output.read("output", f"topic string, {PUBLISHED}, timestamp_type int")


def route_by_topic_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Route decoded raw records into one folder per topic continuously;
    returns records and null values per topic folder."""
    run = _start(spark, "route_by_topic_stream", run_dir)
    wire = stream_table(spark, tables_dir, "wire_log", WIRE_SCHEMA)
    decoded = flows.decoded_wire(wire).select("topic", "partition", "offset", "key", "value", "ts")
    finish(start_append(decoded, f"{run}/topics", f"{run}/checkpoints/topics", "route", partition_by=("topic",)))
    return count_by_topic(spark.read.schema(decoded.schema).parquet(f"{run}/topics"))


# ---------------------------------------------------------------- joins


def windowed_join_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream-stream join of A and B within an hour, 150-minute lateness
    bound; returns the pairs emitted."""
    run = _start(spark, "windowed_join_stream", run_dir)
    pairs = flows.windowed_pairs(
        topic_stream(spark, tables_dir, "input_a"), topic_stream(spark, tables_dir, "input_b")
    )
    finish(start_append(pairs, f"{run}/pairs", f"{run}/checkpoints/pairs", "windowed_join"))
    return spark.read.schema(PAIRS_SCHEMA).parquet(f"{run}/pairs").drop("ts")


def _waiting_lookup(ledger: Ledger, events: DataFrame, table: DataFrame, identity: tuple[str, ...], delay_ms: int, end: bool) -> None:
    lookup_changes(ledger, hold_back(ledger, events, table, delay_ms, end), table, identity)


def _run_lookup(ledger: Ledger, stream: DataFrame, look_up, checkpoint: str, name: str, drain: bool, identity: tuple[str, ...]) -> DataFrame:
    """Run ``look_up(ledger, rows, end)`` over the available input; with ``drain``
    also for what still waits then.  Returns the answers that stand."""
    finish(start_steps(stream, ledger, lambda ledger, rows: look_up(ledger, rows, False), checkpoint, name))
    if drain:
        look_up(ledger, ledger.spark.createDataFrame([], stream.schema), True)
        ledger.commit()
    return standing_answers(ledger, identity)


def stream_table_join_stream(
    spark: SparkSession, tables_dir: str, drain: bool = True, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """B events enriched with table D as of their time.

    An event waits until both topics are well past it.  A table update that comes
    still later corrects the answers it changes.  With ``drain`` the events that
    wait at the end of the input are answered too; the run can go on afterwards.
    Returns the answers that stand."""
    run = _start(spark, "stream_table_join_stream", run_dir)
    streams = {table: topic_stream(spark, tables_dir, table, max_files_per_trigger) for table in ("input_b", "input_d")}

    def look_up(ledger: Ledger, rows: DataFrame, end: bool) -> None:
        events = first_deliveries(ledger, rows.where("topic = 'input_b'")).where("key is not null and value is not null")
        events = events.select(*RECORD_ID, "key", "value", epoch_millis("ts").alias("ts_ms"))
        _waiting_lookup(ledger, events, changelog(of_topic(rows, "input_d")), RECORD_ID, flows.lateness_bound_ms(), end)

    ledger = Ledger(spark, f"{run}/lookup")
    return _run_lookup(ledger, labelled(streams), look_up, f"{run}/checkpoints/lookup", "lookup", drain, RECORD_ID)


def _lanes(spark, tables_dir):
    a = primary.normalized_lane(topic_stream(spark, tables_dir, "input_a"))
    b = primary.normalized_lane(topic_stream(spark, tables_dir, "input_b"))
    return a, b


def _pairs_and_table(pairs: DataFrame, table_c: DataFrame) -> DataFrame:
    """Pairs and records of table C as one stream; the columns of the other are null."""
    table = table_c.select("partition", "offset", "key", "value", "ts")
    return pairs.withColumn("is_pair", F.lit(True)).unionByName(table, allowMissingColumns=True)


def _split_pairs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    pairs = rows.where("is_pair").select(*PAIR_ID, "key", "value", "ts_ms")
    return pairs, primary.enrichment_table(rows.where("is_pair is null").select("partition", "offset", "key", "value", "ts"))


def correlate_and_enrich_stream(
    spark: SparkSession, tables_dir: str, drain: bool = True, run_dir: str | None = None
) -> DataFrame:
    """The flagship job as two chained queries: the windowed join writes pairs to
    an intermediate folder, and a second query follows that folder and looks each
    pair up in table C once both are well past it.  ``drain`` is as in
    :func:`stream_table_join_stream`."""
    run = _start(spark, "correlate_and_enrich_stream", run_dir)
    a, b = _lanes(spark, tables_dir)
    pairs = flows.windowed_pairs(a, b)
    finish(start_append(pairs, f"{run}/pairs", f"{run}/checkpoints/pairs", "pairs"))
    stream = _pairs_and_table(stream_files(spark, f"{run}/pairs", PAIRS_SCHEMA), topic_stream(spark, tables_dir, "input_c"))

    def look_up(ledger: Ledger, rows: DataFrame, end: bool) -> None:
        _waiting_lookup(ledger, *_split_pairs(rows), PAIR_ID, flows.lateness_bound_ms(), end)

    ledger = Ledger(spark, f"{run}/lookup")
    out = _run_lookup(ledger, stream, look_up, f"{run}/checkpoints/lookup", "enrich", drain, PAIR_ID)
    return out.select("key", "value", "ts_ms")


def correlate_and_enrich_low_latency(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The flagship job as one query: windowed join, then a lookup of each pair at
    once in what has arrived of table C.  Answers are never corrected."""
    run = _start(spark, "correlate_and_enrich_low_latency", run_dir)
    stream = _pairs_and_table(flows.windowed_pairs(*_lanes(spark, tables_dir)), topic_stream(spark, tables_dir, "input_c"))

    def look_up(ledger: Ledger, rows: DataFrame, end: bool) -> None:
        lookup_changes(ledger, *_split_pairs(rows), PAIR_ID, correct=False)

    ledger = Ledger(spark, f"{run}/lookup")
    out = _run_lookup(ledger, stream, look_up, f"{run}/checkpoints/lookup", "low_latency", False, PAIR_ID)
    return out.select("key", "value", "ts_ms")


def _counted(ledger: Ledger, stage: str, rows: DataFrame, count: bool) -> DataFrame:
    """Add the number of ``rows`` to the run's count for a stage."""
    if count:
        ledger.numbers[stage] = ledger.numbers.get(stage, 0) + rows.count()
    return rows


def enrich_with_corrections(ledger: Ledger, rows: DataFrame, count: bool = False) -> None:
    """One micro-batch of the flagship job over labelled records of A, B and C."""
    records = first_deliveries(ledger, rows.where("topic <> 'input_c'"))
    lanes = {t: primary.normalized_lane(of_topic(records, f"input_{t}")) for t in "ab"}
    for t, lane in lanes.items():
        _counted(ledger, f"Incoming stream{t.upper()}", of_topic(rows, f"input_{t}"), count)
        _counted(ledger, f"Processed stream{t.upper()}", lane, count)
    pairs = primary.pair_rows(new_pairs(ledger, lanes["a"], lanes["b"]))
    changes = lookup_changes(ledger, pairs, primary.enrichment_table(of_topic(rows, "input_c")), PAIR_ID)
    _counted(ledger, "Outgoing topic A joinStream_A_B_C record", changes, count)


def enrichment_corrections_stream(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The flagship job without a lateness limit.

    Pairs are published as soon as they are found.  Late records add pairs, and late
    table updates replace or retract published rows.  The ledger's table ``changes``
    holds all of that; returned is what stands, one row per enriched pair."""
    run = _start(spark, "enrichment_corrections_stream", run_dir)
    streams = {t: topic_stream(spark, tables_dir, t, max_files_per_trigger) for t in ("input_a", "input_b", "input_c")}
    ledger = Ledger(spark, f"{run}/output-a")
    finish(start_steps(labelled(streams), ledger, enrich_with_corrections, f"{run}/checkpoints/output-a", "corrections"))
    return standing_answers(ledger, PAIR_ID)


# ---------------------------------------------------------------- audit


AUDIT_LABELS = {
    "output-a": "Incoming output record [A]",
    "output-b": "Incoming output record [B]",
    "output-c": "Incoming output record [C]",
}


def audit_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the primary application, then follow its three output folders as
    streams and append one labelled audit row per output record to one audit
    table; returns the audit table."""
    run = _start(spark, "audit_outputs")
    outputs = run_primary_app(spark, tables_dir, f"{run}/app")
    frames = []
    for topic, label in AUDIT_LABELS.items():
        [folder] = outputs[topic].folders("output")
        out = stream_files(spark, folder, OUTPUT_SCHEMA)
        frames.append(
            out.select(
                F.lit(label).alias("label"), "key", "value",
                F.unix_millis("ts").alias("ts_ms"),
                audit_line(F.lit(label), "key", "value").alias("line"),
            )
        )
    audit = frames[0].unionByName(frames[1]).unionByName(frames[2])
    finish(start_append(audit, f"{run}/audit", f"{run}/checkpoints/audit", "audit"))
    return spark.read.schema(audit.schema).parquet(f"{run}/audit")


# ---------------------------------------------------------------- application


def _publish_changes(ledger: Ledger, rows: DataFrame, count: bool = False) -> None:
    """One micro-batch of table D's changes."""
    changes = primary.table_changelog(first_deliveries(ledger, rows))
    _counted(ledger, "Outgoing topic B from kTable D", ledger.add("output", changes), count)


def _publish_lengths(ledger: Ledger, rows: DataFrame, count: bool = False) -> None:
    """One micro-batch of E's running length totals."""
    _counted(ledger, "Incoming streamE", rows, count)
    totals = running_totals(ledger, first_deliveries(ledger, rows))
    _counted(ledger, "Outgoing topic C stream_E record", totals, count)


#: The parts of the continuous application: their inputs and what they do with them.
APP_PARTS = {
    "output-a": (("input_a", "input_b", "input_c"), enrich_with_corrections),
    "output-b": (("input_d",), _publish_changes),
    "output-c": (("input_e",), _publish_lengths),
}


def start_primary_app(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
    observe: bool = False,
    max_files_per_trigger: int | None = None,
    starts: DataFrame | None = None,
):
    """Start the primary application as three continuous queries from one entry
    point, each with its own checkpoint and ledger under ``run_dir``:

    * output-a: pairs of A and B with table C's value, corrected by late data;
    * output-b: table D's upper-cased changes;
    * output-c: per-record running trimmed-length totals of E.

    Starting again with the same ``run_dir`` resumes all three.  Returns the started
    queries; with ``available_now`` they stop by themselves once the available input
    is processed.  :func:`read_app_outputs` reads what they have published.  With
    ``observe`` the records through each labelled stage are counted over the whole
    run (:func:`stage_counts`), as received, so redelivered copies count.  With
    ``starts`` only records from these positions on are followed (:func:`live_starts`)."""
    use_rocksdb_state(spark)
    queries = []
    for name, (tables, step) in APP_PARTS.items():
        stream = labelled({t: topic_stream(spark, tables_dir, t, max_files_per_trigger) for t in tables})
        if starts is not None:
            stream = with_phase(stream, starts).where("phase = 'live'").drop("phase")
        counted = lambda ledger, rows, step=step: step(ledger, rows, observe)
        queries.append(
            start_steps(stream, Ledger(spark, f"{run_dir}/{name}"), counted, f"{run_dir}/checkpoints/{name}", f"primary_{name}", available_now, interval)
        )
    return queries


def read_app_outputs(spark: SparkSession, run_dir: str) -> DataFrame:
    """What the continuous application has published so far: topic, key, value, ts_ms."""
    a, b, c = (Ledger(spark, f"{run_dir}/{name}") for name in APP_PARTS)
    outputs = zip(APP_PARTS, (standing_answers(a, PAIR_ID), b.read("output", PUBLISHED), c.read("running", PUBLISHED)))
    parts = [df.select(F.lit(name).alias("topic"), "key", "value", "ts_ms") for name, df in outputs]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def primary_app_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the continuous primary application over the available input and
    return its three outputs, labelled by topic."""
    run = _start(spark, "primary_app_stream", run_dir)
    finish(*start_primary_app(spark, tables_dir, run))
    return read_app_outputs(spark, run)


def stage_counts(spark: SparkSession, run_dir: str) -> dict[str, int]:
    """Records through each labelled stage of a primary application, over all
    micro-batches that were run with ``observe=True``, restarts included."""
    counts: dict[str, int] = {}
    for name in APP_PARTS:
        counts |= Ledger(spark, f"{run_dir}/{name}").numbers
    return {stage: counts.get(stage, 0) for stage in STAGES}


# ---------------------------------------------------------------- taking over


STARTS_SCHEMA = "topic string, partition int, start bigint"


def live_starts(records: DataFrame, since_ms: int) -> DataFrame:
    """Per topic and partition of labelled records the offset at which the live ones
    start: that of the first record with a time of ``since_ms`` or later, or the end
    of the partition if there is none."""
    live = F.min(F.when(epoch_millis("ts") >= since_ms, F.col("offset")))
    return records.groupBy("topic", "partition").agg(F.coalesce(live, F.max("offset") + 1).alias("start"))


def with_phase(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Add ``phase``: ``history`` before the start of a record's partition, else ``live``.

    ``starts`` has one row per log partition, whatever the number of records."""
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.withColumn("phase", F.when(F.col("offset") < F.col("start"), "history").otherwise("live")).drop("start")


def backfill_and_follow(
    spark: SparkSession,
    tables_dir: str,
    since_ms: int = DEFAULT_AS_OF_MS,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take over a running application: one bounded run builds the outputs' history,
    and the continuous application goes on from where it ended.

    Where each partition's live records start is fixed in the first run and kept under
    ``run_dir``.  The history goes through the application's own steps as one large
    batch, so late live records correct or retract its rows like any others.  Streams
    drop history as they scan a file that holds both.  A run that was stopped, in
    either part, goes on when it is called with the same ``run_dir``.

    Returns what stands: ``topic, key, value, ts_ms`` and ``phase``, which is ``live``
    if a live record had a part in the row, else ``history``."""
    run = _start(spark, "backfill_and_follow", run_dir)
    tables = {t: topic(spark, tables_dir, t) for names, _ in APP_PARTS.values() for t in names}
    positions = Ledger(spark, f"{run}/starts")
    run_first(positions, live_starts(labelled(tables), since_ms), lambda ledger, rows: ledger.add("starts", rows))
    starts = positions.read("starts", STARTS_SCHEMA)

    def backfill(name: str) -> None:
        names, step = APP_PARTS[name]
        history = with_phase(labelled({t: tables[t] for t in names}), starts).where("phase = 'history'").drop("phase")
        run_first(Ledger(spark, f"{run}/{name}"), history, step)

    with ThreadPoolExecutor(max_workers=len(APP_PARTS)) as pool:
        list(pool.map(backfill, APP_PARTS))
    finish(*start_primary_app(spark, tables_dir, run, max_files_per_trigger=max_files_per_trigger, starts=starts))

    a, b, c = (Ledger(spark, f"{run}/{name}") for name in APP_PARTS)
    columns = ["key", "value", "ts_ms", "phase"]
    phase = F.when(F.col("batch") > FIRST_RUN, "live").otherwise("history")
    out = standing_answers(a, PAIR_ID, "batch").withColumn("phase", phase).select(F.lit("output-a").alias("topic"), *columns)
    for name, source, rows in (("output-b", "input_d", b.read("output", PUBLISHED)), ("output-c", "input_e", c.read("running", PUBLISHED))):
        rows = with_phase(rows.withColumn("topic", F.lit(source)), starts)
        out = out.unionByName(rows.select(F.lit(name).alias("topic"), *columns))
    return out
