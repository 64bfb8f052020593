"""Every job with reference SQL returns exactly the SQL's rows, on the
smallest scale and on the table copy with nulls, repeated rows and keys."""

import pytest

from helpers import duck
from keyflow import jobs, plans, streaming, streaming_jobs
from keyflow.plans import exports, primary, retries, topic_health
from keyflow.compare import multiset_diff

BATCH = plans.reference_sql_names()
CONTINUOUS = streaming.reference_sql_names()


def _job(module, name):
    return getattr(module, name, None) or getattr(module, f"{name}_job")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, tables_root, folder, name):
    tables = f"{tables_root}/{folder}"
    df = _job(jobs, name)(spark, tables)
    expected = duck(tables).execute(plans.reference_sql(name)).fetchdf()
    assert list(expected.columns) == df.columns
    diff = multiset_diff(df.toPandas(), expected, df.columns)
    assert diff is None, diff


@pytest.mark.parametrize("name", CONTINUOUS)
def test_continuous_job_matches_sql(spark, tables_root, name):
    tables = f"{tables_root}/odd"
    df = _job(streaming_jobs, name)(spark, tables)
    expected = duck(tables).execute(streaming.reference_sql(name)).fetchdf()
    diff = multiset_diff(df.toPandas(), expected, df.columns)
    assert diff is None, diff


def test_live_key_estimate_within_five_percent(spark, tables_root):
    tables = f"{tables_root}/odd"
    got = {r.topic: r for r in jobs.live_key_estimate(spark, tables).collect()}
    con = duck(tables)
    for topic, table in {"input-a": "input_a", "input-c": "input_c", "input-d": "input_d", "input-e": "input_e"}.items():
        keys = con.execute(f"SELECT count(DISTINCT key) FROM {table}").fetchall()[0][0]
        assert abs(got[topic].approx_keys - keys) <= 0.05 * keys
        if table in ("input_c", "input_d"):
            live = con.execute(
                f"SELECT count(*) FROM (SELECT key, arg_max(value IS NOT NULL, (\"offset\", partition)) AS live "
                f"FROM {table} WHERE key IS NOT NULL GROUP BY key) WHERE live"
            ).fetchall()[0][0]
            assert abs(got[topic].approx_live_keys - live) <= 0.05 * live
        else:
            assert got[topic].approx_live_keys is None


def test_decode_wire_records_matches_python_decoder(spark, tables_root):
    import pyarrow.parquet as pq

    tables = f"{tables_root}/odd"
    raw = pq.read_table(f"{tables}/wire_log.parquet").to_pylist()
    expected = {}
    for r in raw:
        expected[(r["topic"], r["partition"], r["offset"])] = (
            None if r["key"] is None else r["key"].decode("utf-8", "replace"),
            None if r["value"] is None else r["value"].decode("utf-8", "replace"),
            r["timestampType"],
        )
    got = {(r.topic, r.partition, r.offset): (r.key, r.value, r.timestamp_type)
           for r in jobs.decode_wire_records(spark, tables).collect()}
    assert got == expected
    streamed = streaming_jobs.decode_wire_records_stream(spark, tables)
    assert streamed.count() == len(expected)


def test_wire_decode_errors_match_python(spark, tables_root):
    import pyarrow.parquet as pq

    tables = f"{tables_root}/odd"
    seen = {}
    for r in pq.read_table(f"{tables}/wire_log.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = (r["key"], r["value"])

    def bad(b):
        if b is None:
            return False
        try:
            b.decode("utf-8")
            return False
        except UnicodeDecodeError:
            return True

    expected = {}
    for (topic, _, _), (k, v) in seen.items():
        e = expected.setdefault(topic, [0, 0, 0, 0, 0])
        e[0] += 1
        e[1] += k is None
        e[2] += v is None
        e[3] += bad(k)
        e[4] += bad(v)
    got = {r.topic: [r.records, r.null_keys, r.null_values, r.invalid_keys, r.invalid_values]
           for r in jobs.wire_decode_errors(spark, tables).collect()}
    assert got == expected


SPLIT_JOBS = {
    "running_length": lambda t, n: primary.running_length(t["input-e"], rows_per_chunk=n),
    "correlate_and_enrich": lambda t, n: primary.correlate_and_enrich(
        t["input-a"], t["input-b"], t["input-c"], rows_per_chunk=n),
    "stream_table_join": lambda t, n: primary.stream_table_join(t["input-b"], t["input-d"], rows_per_chunk=n),
    "late_arrivals_by_partition": lambda t, n: topic_health.late_arrivals_by_partition(t, rows_per_chunk=n),
    "join_fanout_by_key": lambda t, n: topic_health.join_fanout_by_key(t["input-a"], t["input-b"], rows_per_chunk=n),
    "table_version_history": lambda t, n: topic_health.table_version_history(
        {k: t[k] for k in topic_health.TABLE_TOPICS}, rows_per_chunk=n),
    "events_with_context": lambda t, n: exports.events_with_context(t, rows_per_chunk=n),
    "producer_retry_impact": lambda t, n: retries.producer_retry_impact(t, rows_per_chunk=n),
}


@pytest.mark.parametrize("name", sorted(SPLIT_JOBS))
def test_split_groups_match_sql(spark, tables_root, name):
    """A tiny row budget makes most groups heavy, so the chunked path runs on
    the real tables and must still give the reference rows."""
    tables = f"{tables_root}/odd"
    df = SPLIT_JOBS[name](jobs.input_topics(spark, tables), 40)
    expected = duck(tables).execute(plans.reference_sql(name)).fetchdf()
    cols = list(expected.columns)
    diff = multiset_diff(df.select(*cols).toPandas(), expected, cols)
    assert diff is None, diff


@pytest.mark.parametrize(
    "stream_job, batch_sql",
    [("windowed_join_stream", "windowed_join"), ("correlate_and_enrich_low_latency", "correlate_and_enrich")],
)
def test_single_batch_streams_equal_batch(spark, tables_root, stream_job, batch_sql):
    """Read as one micro-batch, nothing is behind the watermark, so the
    continuous join and the unbuffered lookup give the batch rows."""
    tables = f"{tables_root}/odd"
    df = getattr(streaming_jobs, stream_job)(spark, tables)
    expected = duck(tables).execute(plans.reference_sql(batch_sql)).fetchdf()
    diff = multiset_diff(df.toPandas(), expected, df.columns)
    assert diff is None, diff


LATEST_WATERMARKED = {
    # The latest event time each buffered lookup watermarks, per input.
    "stream_table_join_stream": [
        "SELECT epoch_us(max(ts)) // 1000 FROM input_b WHERE key IS NOT NULL AND value IS NOT NULL",
        "SELECT epoch_us(max(ts)) // 1000 FROM input_d WHERE key IS NOT NULL",
    ],
    "correlate_and_enrich_stream": [
        "SELECT max(ts_ms) FROM ({pairs})",
        "SELECT epoch_us(max(ts)) // 1000 FROM input_c WHERE key IS NOT NULL",
    ],
}


@pytest.mark.parametrize(
    "stream_job, batch_sql",
    [("stream_table_join_stream", "stream_table_join"), ("correlate_and_enrich_stream", "correlate_and_enrich")],
)
def test_buffered_streams_hold_back_only_the_last_window(spark, tables_root, stream_job, batch_sql):
    """Buffered lookups emit a row once the watermark (150 minutes behind the
    slower input's latest time) passes it; a finite replay keeps the rest."""
    from collections import Counter

    tables = f"{tables_root}/odd"
    con = duck(tables)
    df = getattr(streaming_jobs, stream_job)(spark, tables, drain=False)
    got = Counter(map(tuple, df.select("key", "value", "ts_ms").collect()))
    expected = Counter(map(tuple, con.execute(
        f"SELECT key, value, ts_ms FROM ({plans.reference_sql(batch_sql)})").fetchall()))
    assert not (got - expected)
    pairs = plans.reference_sql("correlated_pairs")
    horizon = min(con.execute(q.format(pairs=pairs)).fetchall()[0][0] for q in LATEST_WATERMARKED[stream_job])
    held_back = expected - got
    assert all(ts >= horizon - 9_000_000 for _, _, ts in held_back.elements())
    assert sum(got.values()) > 0.9 * sum(expected.values())


def test_decode_stream_equals_batch(spark, tables_root):
    tables = f"{tables_root}/odd"
    batch = jobs.decode_wire_records(spark, tables).toPandas()
    stream = streaming_jobs.decode_wire_records_stream(spark, tables).toPandas()
    assert multiset_diff(stream, batch, list(batch.columns)) is None


def test_enriched_pairs_are_the_flagship_rows(spark, tables_root):
    tables = f"{tables_root}/odd"
    reasons = jobs.enrichment_miss_reasons(spark, tables)
    counts = {r.reason: r["count"] for r in reasons.groupBy("reason").count().collect()}
    assert set(counts) <= {"enriched", "deleted", "filtered", "written_later", "absent"}
    assert counts["enriched"] == jobs.correlate_and_enrich(spark, tables).count()
    assert sum(counts.values()) == jobs.correlated_pairs(spark, tables).count()
