"""Replaying exported tables in several micro-batches gives the batch
results: copies that arrive in a later micro-batch are still dropped, and
totals and table states carry across batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import duck
from keyflow import plans
from keyflow.compare import multiset_diff
from keyflow.session import new_run_dir
from keyflow.sources.sinks import POSITIONED_SCHEMA, as_sink_rows, count_by_topic, read_published
from keyflow.sources.topics import RECORD_SCHEMA
from keyflow.sources.wire import WIRE_SCHEMA
from keyflow.streaming import flows
from keyflow.streaming.runner import finish, start_append, stream_files

PIECES = 4


def _split(src: str, folder) -> str:
    """Copy a table into PIECES files in its row order (the arrival order)."""
    folder.mkdir()
    table = pq.read_table(src)
    step = -(-table.num_rows // PIECES)
    for i in range(PIECES):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(tables_root):
    return f"{tables_root}/odd"


def _stream(spark, folder, schema=RECORD_SCHEMA):
    return stream_files(spark, folder, schema, max_files_per_trigger=1)


def test_lane_replay(spark, odd, tmp_path):
    from keyflow.plans.lanes import lane_output

    frames = []
    run = new_run_dir(spark, "replay_lanes")
    for table, topic in (("input_a", "output-a"), ("input_b", "output-b")):
        src = _split(f"{odd}/{table}.parquet", tmp_path / table)
        out = as_sink_rows(lane_output(_stream(spark, src), topic), POSITIONED_SCHEMA)
        finish(start_append(out, f"{run}/{topic}", f"{run}/ck-{topic}", topic))
        frames.append(read_published(spark, f"{run}/{topic}", POSITIONED_SCHEMA).select(
            F.lit(topic).alias("topic"), "partition", "offset", "key", "value", "ts_ms"))
    got = frames[0].unionByName(frames[1])
    expected = duck(odd).execute(plans.reference_sql("filter_and_normalize")).fetchdf()
    assert multiset_diff(got.toPandas(), expected, got.columns) is None


def test_route_replay(spark, odd, tmp_path):
    src = _split(f"{odd}/wire_log.parquet", tmp_path / "wire")
    run = new_run_dir(spark, "replay_route")
    decoded = flows.decoded_wire(_stream(spark, src, WIRE_SCHEMA)).select(
        "topic", "partition", "offset", "key", "value", "ts")
    finish(start_append(decoded, f"{run}/topics", f"{run}/ck", "route", partition_by=("topic",)))
    got = count_by_topic(spark.read.parquet(f"{run}/topics"))
    expected = duck(odd).execute(plans.reference_sql("route_by_topic")).fetchdf()
    assert multiset_diff(got.toPandas(), expected, got.columns) is None
