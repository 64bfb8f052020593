"""Streaming dataflows that Spark's own streaming operators express: the batch
plans on streaming inputs, and the watermarked windowed join.

Each function takes streaming DataFrames and returns a streaming DataFrame;
``keyflow.streaming_jobs`` attaches sources, sinks and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis, trimmed_utf16_length, wrap_int32
from keyflow.operators.joins import HOUR_MS
from keyflow.operators.tables import changelog, latest_per_key
from keyflow.plans import primary
from keyflow.sources.topics import distinct_records
from keyflow.sources.wire import WIRE_RECORD_ID, decode_wire

# Lateness bound of the windowed join: twice the window plus the grace
# period, the time a partner stays available for a late record.
DEFAULT_WINDOW_MS = HOUR_MS
DEFAULT_GRACE_MS = 30 * 60 * 1000


def lateness_bound_ms(window_ms: int = DEFAULT_WINDOW_MS, grace_ms: int = DEFAULT_GRACE_MS) -> int:
    return 2 * window_ms + grace_ms


def _interval(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def table_changes(table: DataFrame) -> DataFrame:
    """Upper-cased changelog rows of a table stream, copies dropped
    (``partition, offset, key, value, ts_ms``)."""
    return primary.table_changelog(table)


def table_latest(table: DataFrame) -> DataFrame:
    """Per-key current record of a table stream (update mode): ``key,
    value, ts_ms, offset``; a delete leaves the key with a null value."""
    latest = latest_per_key(changelog(table))
    return latest.select("key", "value", epoch_millis("ts").alias("ts_ms"), "offset")


def length_totals(stream_e: DataFrame) -> DataFrame:
    """Per-key trimmed-length totals of E (update mode): ``key, total (int,
    wrapped), value (its text), ts_ms, offset``.  Copies are dropped before
    the sum."""
    recs = distinct_records(stream_e.where(F.col("key").isNotNull()))
    totals = recs.groupBy("key").agg(
        F.sum(trimmed_utf16_length("value")).alias("_total"),
        F.max(epoch_millis("ts")).alias("ts_ms"),
        F.max("offset").alias("offset"),
    )
    return totals.select(
        "key",
        wrap_int32("_total").alias("total"),
        wrap_int32("_total").cast("string").alias("value"),
        "ts_ms",
        "offset",
    )


def mirror(records: DataFrame) -> DataFrame:
    """Copy of a topic, one row per record, text unchanged."""
    return distinct_records(records).select("partition", "offset", "key", "value", "ts")


def decoded_wire(wire: DataFrame) -> DataFrame:
    """Connector records decoded to strings, one row per record."""
    return decode_wire(distinct_records(wire.drop("headers"), record_id=WIRE_RECORD_ID))


def watermarked(records: DataFrame, delay_ms: int) -> DataFrame:
    """Records with a watermark ``delay_ms`` behind the greatest time seen,
    copies dropped while the watermark has not passed them."""
    return records.withWatermark("ts", _interval(delay_ms)).dropDuplicatesWithinWatermark(
        ["partition", "offset"]
    )


def _bucket(t_ms: Column, within_ms: int) -> Column:
    return F.floor(t_ms / F.lit(4 * max(int(within_ms), 1))).cast("long")


def windowed_pairs(
    stream_a: DataFrame,
    stream_b: DataFrame,
    within_ms: int = DEFAULT_WINDOW_MS,
    delay_ms: int | None = None,
) -> DataFrame:
    """Stream-stream windowed join of two (already filtered) record streams:
    ``a_partition, a_offset, b_partition, b_offset, key, value, ts_ms, ts``.

    Both inputs carry a watermark ``delay_ms`` behind (default twice the
    window plus grace); with the time-range condition Spark drops join state
    once the watermark guarantees no more partners, and records behind the
    watermark are dropped (``numRowsDroppedByWatermark``).

    As in the batch join, time is cut into buckets of four windows and each B
    record is copied to the buckets its window touches.  A record is then
    tested against its own bucket only, and a hot key is spread over tasks."""
    delay = lateness_bound_ms() if delay_ms is None else delay_ms
    a = watermarked(stream_a.where(F.col("key").isNotNull() & F.col("value").isNotNull()), delay)
    b = watermarked(stream_b.where(F.col("key").isNotNull() & F.col("value").isNotNull()), delay)
    a = a.select(
        F.col("key").alias("a_key"), F.col("partition").alias("a_partition"),
        F.col("offset").alias("a_offset"), F.col("value").alias("a_value"), F.col("ts").alias("a_ts"),
        _bucket(epoch_millis("ts"), within_ms).alias("a_bucket"),
    )
    b = b.select(
        F.col("key").alias("b_key"), F.col("partition").alias("b_partition"),
        F.col("offset").alias("b_offset"), F.col("value").alias("b_value"), F.col("ts").alias("b_ts"),
        F.explode(
            F.sequence(
                _bucket(epoch_millis("ts") - within_ms, within_ms), _bucket(epoch_millis("ts") + within_ms, within_ms)
            )
        ).alias("b_bucket"),
    )
    window = F.expr(f"INTERVAL {int(within_ms)} MILLISECONDS")
    cond = (
        (F.col("a_key") == F.col("b_key"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("b_ts") >= F.col("a_ts") - window)
        & (F.col("b_ts") <= F.col("a_ts") + window)
    )
    joined = a.join(b, cond, "inner")
    ts_ms = F.greatest(epoch_millis("a_ts"), epoch_millis("b_ts"))
    return joined.select(
        "a_partition", "a_offset", "b_partition", "b_offset",
        F.col("a_key").alias("key"),
        F.concat("a_value", "b_value").alias("value"),
        ts_ms.alias("ts_ms"),
        F.timestamp_millis(ts_ms).alias("ts"),
    )
