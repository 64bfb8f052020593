"""Laws checked on random small logs against a plain-Python model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import records
from keyflow.functions import trimmed_utf16_length, upper_full
from keyflow.operators.tables import changelog, snapshot, table_filter, table_map_values
from keyflow.plans import primary

KEYS = st.sampled_from(["a", "b", " a", "a\t", None])
VALUES = st.sampled_from(["x1", "y", "1", "", " ß1 ", "\U0001F600", None, "ﬁ1"])
LOGS = st.lists(st.tuples(KEYS, VALUES, st.integers(0, 50), st.integers(0, 2)), min_size=1, max_size=25)


def _rows(log):
    # Offsets are positions, so (partition, offset) is unique per record.
    return [[k, v, t, p, i] for i, (k, v, t, p) in enumerate(log)]


def _model_current(log):
    best = {}
    for i, (k, v, t, p) in enumerate(log):
        if k is None:
            continue
        if k not in best or (i, p) > best[k][0]:
            best[k] = ((i, p), v)
    return {k: v for k, (_, v) in best.items()}


@settings(max_examples=8, deadline=None)
@given(LOGS)
def test_snapshot_of_filtered_log_is_filtered_snapshot(spark, log):
    df = records(spark, _rows(log))
    passes = lambda _k, v: v.contains("1")
    filtered_first = snapshot(table_filter(changelog(df), passes))
    got = {r.key: r.value for r in filtered_first.collect()}
    model = {k: v for k, v in _model_current(log).items() if v is not None and "1" in v}
    assert got == model
    snapshot_first = snapshot(changelog(df)).where(F.col("value").contains("1"))
    assert {r.key: r.value for r in snapshot_first.collect()} == model


@settings(max_examples=8, deadline=None)
@given(LOGS)
def test_last_running_total_equals_reduce(spark, log):
    df = records(spark, _rows(log))
    running = primary.running_length(df)
    last = {}
    for r in running.collect():
        if r.key not in last or r.offset > last[r.key][0]:
            last[r.key] = (r.offset, r.value, r.ts_ms)
    totals = {r.key: (str(r.total), r.ts_ms) for r in primary.length_totals(df).collect()}
    assert {k: (v, t) for k, (_, v, t) in last.items()} == totals


@settings(max_examples=8, deadline=None)
@given(LOGS)
def test_upper_is_idempotent_and_lengths_match_python(spark, log):
    df = records(spark, _rows(log))
    out = df.select(
        "value",
        upper_full("value").alias("u"),
        upper_full(upper_full("value")).alias("uu"),
        trimmed_utf16_length("value").alias("n"),
    ).collect()
    for r in out:
        assert r.u == r.uu
        if r.value is None:
            assert r.n == 0
        else:
            trimmed = r.value.strip("".join(chr(c) for c in range(0x21)))
            assert r.n == len(trimmed.encode("utf-16-le")) // 2
            assert r.u == r.value.upper()


@settings(max_examples=6, deadline=None)
@given(LOGS)
def test_changelog_latest_live_rows_are_the_snapshot(spark, log):
    df = records(spark, _rows(log))
    upper_log = table_map_values(changelog(df), upper_full)
    got = {r.key: r.value for r in snapshot(upper_log).collect()}
    model = {k: v.upper() for k, v in _model_current(log).items() if v is not None}
    assert got == model
