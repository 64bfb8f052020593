"""Continuous jobs: restart without lost or repeated rows, and late data."""

from pyspark.sql import functions as F

from helpers import BASE_MS, write_records
from keyflow.session import new_run_dir
from keyflow.sources.sinks import POSITIONED_SCHEMA, as_sink_rows, read_published
from keyflow.sources.topics import RECORD_SCHEMA
from keyflow.streaming import flows
from keyflow.streaming.runner import finish, start_append, stream_files
from keyflow.streaming_jobs import PAIRS_SCHEMA


def test_changelog_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src = tmp_path / "input_d"
    src.mkdir()
    run = new_run_dir(spark, "test_changelog_restart")
    rows1 = [(0, 1, BASE_MS + 1, "k1", "a"), (0, 2, BASE_MS + 2, "k2", None), (1, 1, BASE_MS + 3, None, "x")]
    rows2 = [(0, 3, BASE_MS + 4, "k1", "ß"), (0, 1, BASE_MS + 1, "k1", "a")]  # a redelivered copy
    def run_once():
        stream = stream_files(spark, str(src), RECORD_SCHEMA)
        out = as_sink_rows(flows.table_changes(stream), POSITIONED_SCHEMA)
        finish(start_append(out, f"{run}/out", f"{run}/ck", "changes"))
    write_records(src, "b1", rows1)
    run_once()
    run_once()  # a restart with no new input adds nothing
    write_records(src, "b2", rows2)
    run_once()
    got = sorted(read_published(spark, f"{run}/out", POSITIONED_SCHEMA).select("offset", "key", "value").collect())
    assert [tuple(r) for r in got] == [(1, "k1", "A"), (2, "k2", None), (3, "k1", "SS")]


def test_late_data_join_bound(spark, tmp_path):
    # Late partners join while the watermark, 150 minutes behind the latest
    # time, has not passed them.
    m = 60_000
    a_dir, b_dir = tmp_path / "a", tmp_path / "b"
    a_dir.mkdir()
    b_dir.mkdir()
    run = new_run_dir(spark, "test_late_join")

    dropped = []

    def step():
        from keyflow.streaming.runner import dropped_by_watermark

        a = stream_files(spark, str(a_dir), RECORD_SCHEMA)
        b = stream_files(spark, str(b_dir), RECORD_SCHEMA)
        pairs = flows.windowed_pairs(a, b)
        q = start_append(pairs, f"{run}/pairs", f"{run}/ck", "late")
        finish(q)
        dropped.append(dropped_by_watermark(q))

    write_records(a_dir, "1", [(0, 1, BASE_MS + 250 * m, "l50", "a"), (0, 2, BASE_MS + 180 * m, "l120", "a"),
                              (0, 3, BASE_MS + 100 * m, "l200", "a")])
    step()
    write_records(a_dir, "2", [(0, 4, BASE_MS + 300 * m, "x", "a")])
    write_records(b_dir, "2", [(0, 1, BASE_MS + 300 * m, "y", "b")])
    step()
    write_records(a_dir, "3", [(0, 5, BASE_MS + 300 * m, "x", "a")])
    step()
    write_records(b_dir, "4", [(0, 2, BASE_MS + 250 * m, "l50", "b"), (0, 3, BASE_MS + 180 * m, "l120", "b"),
                              (0, 4, BASE_MS + 100 * m, "l200", "b")])
    step()
    keys = {r.key for r in spark.read.schema(PAIRS_SCHEMA).parquet(f"{run}/pairs").collect()}
    assert keys == {"l50", "l120"}
    # The B record of l200 came after the watermark passed it.
    assert dropped[-1] >= 1


def test_totals_stream_counts_late_copy_once(spark, tmp_path):
    from keyflow.streaming.runner import latest_changes, start_changes

    src = tmp_path / "input_e"
    src.mkdir()
    run = new_run_dir(spark, "test_totals")

    def step():
        totals = flows.length_totals(stream_files(spark, str(src), RECORD_SCHEMA))
        totals = totals.select("key", "value", "ts_ms", "offset")
        finish(start_changes(totals, f"{run}/out", f"{run}/ck", "totals"))
        return latest_changes(spark, f"{run}/out", totals.schema)

    write_records(src, "1", [(0, 1, BASE_MS + 5, "k", " ab "), (0, 2, BASE_MS + 3, "k", None), (0, 3, BASE_MS + 1, None, "zz")])
    step()
    # The copy of offset 1 arrives again with a new record.
    write_records(src, "2", [(0, 1, BASE_MS + 5, "k", " ab "), (0, 4, BASE_MS + 2, "k", "\U0001F600")])
    got = {r.key: (r.value, r.ts_ms, r.offset) for r in step().collect()}
    assert got == {"k": ("4", BASE_MS + 5, 4)}


def test_materialized_view_survives_replayed_batch(spark, tmp_path):
    from keyflow.streaming.runner import latest_changes, start_changes

    src = tmp_path / "input_d"
    src.mkdir()
    run = new_run_dir(spark, "test_materialize")
    write_records(src, "1", [(0, 1, BASE_MS, "k1", "x"), (0, 2, BASE_MS, "k2", "y"), (0, 3, BASE_MS, "k2", None)])
    latest = flows.table_latest(stream_files(spark, str(src), RECORD_SCHEMA))
    finish(start_changes(latest, f"{run}/changes", f"{run}/ck", "view"))
    # Replaying batch 0 by hand rewrites the same folder with the same rows.
    batch0 = spark.read.parquet(f"{run}/changes/batch_id=0")
    rows = batch0.collect()
    batch0.write.mode("overwrite").parquet(f"{run}/replay")
    spark.read.parquet(f"{run}/replay").write.mode("overwrite").parquet(f"{run}/changes/batch_id=0")
    view = latest_changes(spark, f"{run}/changes", latest.schema).where(F.col("value").isNotNull())
    assert sorted(tuple(r) for r in view.select("key", "value").collect()) == [("k1", "x")]
    assert len(rows) == 2


def test_mirrors_progress_independently(spark, tmp_path):
    a_dir, b_dir = tmp_path / "a", tmp_path / "b"
    a_dir.mkdir()
    b_dir.mkdir()
    run = new_run_dir(spark, "test_mirrors")

    def mirror(src, name):
        out = as_sink_rows(flows.mirror(stream_files(spark, str(src), RECORD_SCHEMA)).withColumn(
            "ts_ms", F.unix_millis("ts")).drop("ts"), POSITIONED_SCHEMA)
        finish(start_append(out, f"{run}/{name}", f"{run}/ck-{name}", name))
        return sorted(r.offset for r in read_published(spark, f"{run}/{name}", POSITIONED_SCHEMA).collect())

    write_records(a_dir, "1", [(0, 1, BASE_MS, "k", None), (0, 2, BASE_MS, None, "")])
    write_records(b_dir, "1", [(0, 7, BASE_MS, "k", "x")])
    assert mirror(a_dir, "output-a") == [1, 2]
    write_records(a_dir, "2", [(0, 3, BASE_MS, "k", "y"), (0, 1, BASE_MS, "k", None)])
    assert mirror(a_dir, "output-a") == [1, 2, 3]
    # B's query starts later with its own checkpoint and sees only its input.
    assert mirror(b_dir, "output-b") == [7]
    assert mirror(b_dir, "output-b") == [7]
