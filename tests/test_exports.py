"""Topics prepared for other systems."""

from collections import defaultdict

import pyarrow as pa
import pytest

from helpers import records
from keyflow import jobs
from keyflow.plans import exports
from keyflow.sources.partitioner import hash_all, murmur2

DAY = 86_400_000


def plain_murmur2(data: bytes) -> int:
    """The hash over plain integers, byte by byte."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i : i + 4], "little") * m & mask
        h = (h * m & mask) ^ ((k ^ k >> 24) * m & mask)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    return h ^ h >> 15


def test_murmur2(spark):
    known = {"21": -973932308, "abc": 479470107}
    texts = [*known, "", "a", "abcd", "ß", "日本語", "🙂 x", "0" * 1000, "\x00\x00\x00\x00\x01"]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = {r.t: r.h for r in df.select("t", murmur2("t").alias("h")).collect()}
    assert got.pop(None) is None
    assert got == {t: plain_murmur2(t.encode()) for t in texts}
    assert {t: got[t] - (1 << 32) * (got[t] >> 31) for t in known} == known


def test_keys_of_all_lengths_are_hashed_together():
    texts = ["x" * 9, "left out", "", None, *("kéy-" * 5)[:19], *("0123456789"[:n] for n in range(11)), "日本" * 300]
    got = hash_all(pa.array(texts)[2:]).tolist()
    assert got == [plain_murmur2((t or "").encode()) for t in texts[2:]]
    assert hash_all(pa.array([], pa.string())).tolist() == []


@pytest.mark.parametrize("folder, partitions, chunk", [("odd", 150, 1 << 20), ("odd", 7, 50)])
def test_reloaded_topics_keep_each_key_in_order(spark, tables_root, folder, partitions, chunk):
    topics = jobs.input_topics(spark, f"{tables_root}/{folder}")
    got = {(r.topic, r.source_partition, r.source_offset): tuple(r)[3:]
           for r in exports.reload_topics(topics, partitions, rows_per_chunk=chunk).collect()}
    places, want = defaultdict(list), {}
    for name, df in topics.items():
        for r in df.distinct().collect():
            p = r.partition % partitions if r.key is None else (plain_murmur2(r.key.encode()) & 0x7FFFFFFF) % partitions
            places[name, p].append((r.offset, r.partition, r.key, r.value, round(r.ts.timestamp() * 1000)))
    for (name, p), rows in places.items():
        for i, (offset, partition, key, value, ts_ms) in enumerate(sorted(rows, key=lambda r: r[:2])):
            want[name, partition, offset] = (p, i, key, value, ts_ms)
    assert got == want


def test_reload_writes_a_folder_per_topic(spark, tables_root):
    written = jobs.reload_topics(spark, f"{tables_root}/odd")
    folders = {f.split("/")[-2] for f in written.inputFiles()}
    assert folders == {f"topic=input-{t}" for t in "abcde"}


def test_daily_deltas_follow_event_time(spark):
    table = records(spark, [
        ["k", "late", 5, 0, 9],              # the greatest offset, but an early time
        ["k", "v1", 10, 0, 0],
        ["k", "v2", DAY + 1, 0, 1],
        ["k", "v1", DAY + 2, 0, 2],          # back to the value of the day before: no row
        ["k", None, 2 * DAY, 0, 3],
        ["k", None, 3 * DAY, 0, 4],
        ["k", "", 5 * DAY - 1, 0, 5],        # an empty string is a value
        ["gone", "x", 1, 0, 6],
        ["gone", None, 1, 0, 7],             # equal times: the greater offset counts
        [None, "x", 1, 0, 8],
    ])
    got = [tuple(r) for r in exports.daily_table_deltas({"t": table}).orderBy("day").collect()]
    assert [(str(day), *rest) for _, day, *rest in got] == [
        ("1970-01-01", "k", "insert", None, "v1"),
        ("1970-01-03", "k", "delete", "v1", None),
        ("1970-01-05", "k", "insert", None, ""),
    ]


def test_daily_deltas_add_up_to_the_table(spark, tables_root):
    tables = f"{tables_root}/odd"
    day = jobs.DEFAULT_AS_OF_MS // DAY
    rows = jobs.daily_table_deltas(spark, tables).where(f"topic = 'input-d' and day < date_from_unix_date({day})")
    state = {}
    for r in rows.orderBy("day").collect():
        assert state.get(r.key) == r.old_value
        state[r.key] = r.new_value
    want = jobs.table_snapshot_as_of(spark, tables, day * DAY - 1)
    assert {k: v for k, v in state.items() if v is not None} == {r.key: r.value for r in want.collect()}
