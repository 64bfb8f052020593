"""Continuous jobs on tables that are folders, resumed after more files arrive."""

import pytest
from pyspark.errors import AnalysisException

from keyflow import jobs, streaming_jobs


def in_parts(spark, source, target, table, parts):
    """Append the given thirds of a table to a folder of the table's name."""
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    for part in parts:
        rows.where(f"pmod(xxhash64(partition, offset), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")


@pytest.mark.parametrize(
    "job, tables",
    [
        ("table_changelog_stream", ["input_d"]),
        ("running_length_stream", ["input_e"]),
        ("materialize_table", ["input_d"]),
        ("live_key_state", ["input_c", "input_d", "input_e"]),
        ("mirror_topics", ["input_a", "input_b"]),
        ("route_by_topic_stream", ["wire_log"]),
    ],
)
def test_folder_tables_and_resume_equal_one_run(spark, tables_root, tmp_path, job, tables):
    source, grown, run = f"{tables_root}/sf0.001", str(tmp_path / "tables"), str(tmp_path / "run")
    run_job = getattr(streaming_jobs, job)
    want = sorted(map(str, run_job(spark, source).collect()))
    for parts in ([0, 1], [2]):
        for table in tables:
            in_parts(spark, source, grown, table, parts)
        got = sorted(map(str, run_job(spark, grown, run_dir=run).collect()))
    assert got == want


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        streaming_jobs.table_changelog_stream(spark, str(tmp_path))


def test_routing_an_empty_log_gives_no_topics(spark, tables_root, tmp_path):
    spark.read.parquet(f"{tables_root}/sf0.001/wire_log.parquet").limit(0).write.parquet(str(tmp_path / "wire_log.parquet"))
    assert jobs.route_by_topic(spark, str(tmp_path)).count() == 0
