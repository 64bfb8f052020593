"""The filter-and-normalize application and the audit trail of its lanes.

Two independent lanes: A to output-a and B to output-b, each keeping values
that contain ``1`` and upper-casing them.  Audit rows record every record
entering and leaving a lane under a stage label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis
from keyflow.operators.streams import tap
from keyflow.plans.primary import normalized_lane
from keyflow.sources.topics import distinct_records

LANE_OUTPUTS = {"A": "output-a", "B": "output-b"}


def lane_output(records: DataFrame, topic: str, needle: str = "1") -> DataFrame:
    """One lane: ``topic, partition, offset, key, value, ts_ms``.

    The filter runs before deduplication so it reaches the scan and fewer rows
    are shuffled; copies agree on the value, so the order does not matter."""
    kept = distinct_records(normalized_lane(records, needle))
    return kept.select(
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        "key",
        "value",
        epoch_millis("ts").alias("ts_ms"),
    )


def filter_and_normalize(stream_a: DataFrame, stream_b: DataFrame, needle: str = "1") -> dict[str, DataFrame]:
    """Both lanes, by output topic."""
    return {
        "output-a": lane_output(stream_a, "output-a", needle),
        "output-b": lane_output(stream_b, "output-b", needle),
    }


def lane_audit(records: DataFrame, name: str, needle: str = "1") -> DataFrame:
    """Audit rows of one lane: ``Incoming stream<name>`` for every record with
    its original value and ``Processed stream<name>`` for every kept record
    with its upper-cased value."""
    recs = distinct_records(records)
    incoming = tap(recs, f"Incoming stream{name}")
    processed = tap(normalized_lane(recs, needle), f"Processed stream{name}")
    rows = incoming.unionByName(processed)
    return rows.select(
        "stage", "partition", "offset", "key", "value", epoch_millis("ts").alias("ts_ms")
    )


def stream_tap_audit(stream_a: DataFrame, stream_b: DataFrame, needle: str = "1") -> DataFrame:
    """Audit trail of both lanes: ``stage, partition, offset, key, value, ts_ms``."""
    return lane_audit(stream_a, "A", needle).unionByName(lane_audit(stream_b, "B", needle))
