"""Joins between streams and tables, keyed on the record key.

``windowed_join`` pairs two event streams within a time window; ``asof_join``
looks each event up in a changelog table as of the event's time.  Neither puts
all rows of one key into one task: both cut time into buckets or chunks, so a
key that holds a large share of the data is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis
from keyflow.operators.scan import (
    DEFAULT_BROADCAST_LIMIT,
    DEFAULT_ROWS_PER_CHUNK,
    Running,
    ordered_scan,
)
from keyflow.sources.topics import distinct_records

HOUR_MS = 3_600_000


def windowed_join(
    left: DataFrame,
    right: DataFrame,
    within_ms: int = HOUR_MS,
    bucket_ms: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Inner join of two record streams on key, for records whose times differ
    by at most ``within_ms`` (both bounds inclusive, either side first).

    Every qualifying pair is returned, so m and n matching records give m x n
    rows.  Records with a null key never match.

    Output: ``key, a_partition, a_offset, a_value, a_ts_ms, b_partition,
    b_offset, b_value, b_ts_ms``.

    Plan: time is cut into buckets of ``bucket_ms`` (default four windows).
    A left record joins on ``(key, its bucket)``; a right record is copied to
    every bucket its window ``[t - within, t + within]`` touches (1.5 copies on
    average with the default), so each pair meets in exactly one bucket.  The
    equi-join on ``(key, bucket)`` bounds the work of a hot key by its rows per
    bucket instead of its rows overall, and the time range is a residual
    condition.  With ``distinct`` the redelivered copies are dropped first, in a
    shuffle of whole rows: the join then reads its own shuffle directly, which
    lets adaptive execution split a bucket that is still too large.
    """
    width = int(bucket_ms or 4 * within_ms)
    if width < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    t = F.col("_t")

    a = left.where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "value", epoch_millis("ts").alias("_t")
    )
    b = right.where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "value", epoch_millis("ts").alias("_t")
    )
    if distinct:
        a, b = distinct_records(a), distinct_records(b)
    a = a.withColumn("_bucket", F.floor(t / F.lit(width)).cast("long"))
    b = b.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor((t - F.lit(within_ms)) / F.lit(width)).cast("long"),
                F.floor((t + F.lit(within_ms)) / F.lit(width)).cast("long"),
            )
        ),
    )

    a = a.select(
        "key",
        "_bucket",
        F.col("partition").alias("a_partition"),
        F.col("offset").alias("a_offset"),
        F.col("value").alias("a_value"),
        F.col("_t").alias("a_ts_ms"),
    )
    b = b.select(
        "key",
        "_bucket",
        F.col("partition").alias("b_partition"),
        F.col("offset").alias("b_offset"),
        F.col("value").alias("b_value"),
        F.col("_t").alias("b_ts_ms"),
    )
    near = F.abs(F.col("a_ts_ms") - F.col("b_ts_ms")) <= F.lit(within_ms)
    return a.join(b, on=["key", "_bucket"], how="inner").where(near).drop("_bucket")


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    event_ts_ms: str = "ts_ms",
    distinct: bool = False,
    keep_unmatched: bool = False,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Backward as-of lookup of events in a changelog table.

    For each event (a row with ``key`` and ``event_ts_ms``), the key's table
    version is the changelog row with the greatest ``(ts, offset, partition)``
    among those with ``ts <= event time``.  An event whose version exists and
    is not a tombstone gives one row: the event's columns plus
    ``table_value``.  Absent or deleted keys give nothing; later table
    versions revise nothing.  Events and versions with a null key are ignored.

    Plan: events and versions are unioned and scanned per key in time order,
    versions before events at equal times, carrying the greatest version seen
    so far (``ordered_scan``, which splits heavy keys into time chunks).  The
    version is carried as a struct so a tombstone hides older values instead
    of being skipped like a null.  With ``keep_unmatched`` every event is
    returned, with ``table_found`` (a version exists) and ``table_value``
    (null for a delete or no version).  With ``distinct``, identical input rows
    (redelivered copies) are dropped in the same shuffle.  Only versions feed
    the carried maximum, so heavy keys' chunk totals are computed from the
    versions alone.
    """
    ev = events.where(F.col("key").isNotNull())
    ev_struct = F.struct(*[F.col(c) for c in ev.columns])
    ev_type = ev.select(ev_struct.alias("s")).schema["s"].dataType

    ver_struct = F.struct(
        epoch_millis("ts").alias("t"),
        F.col("offset"),
        F.col("partition"),
        F.col("value"),
    )
    vs = versions.where(F.col("key").isNotNull())
    ver_type = vs.select(ver_struct.alias("s")).schema["s"].dataType

    left = ev.select(
        "key",
        F.col(event_ts_ms).cast("long").alias("_t"),
        F.lit(1).alias("_side"),
        ev_struct.alias("_ev"),
        F.lit(None).cast(ver_type).alias("_ver"),
    )
    right = vs.select(
        "key",
        epoch_millis("ts").alias("_t"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(ev_type).alias("_ev"),
        ver_struct.alias("_ver"),
    )
    scanned = ordered_scan(
        left.unionByName(right),
        by=["key"],
        order=["_t", "_side"],
        measures=[Running("_asof", "max", "_ver", inclusive=True)],
        split_on="_t",
        distinct=distinct,
        carry_from=right,
        rows_per_chunk=rows_per_chunk,
        broadcast_limit=broadcast_limit,
    )
    events_out = scanned.where(F.col("_side") == 1)
    if keep_unmatched:
        return events_out.select(
            "_ev.*",
            F.col("_asof").isNotNull().alias("table_found"),
            F.col("_asof.value").alias("table_value"),
        )
    hits = events_out.where(F.col("_asof").isNotNull() & F.col("_asof.value").isNotNull())
    return hits.select("_ev.*", F.col("_asof.value").alias("table_value"))
