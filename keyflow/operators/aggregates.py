"""Keyed reductions of event streams.

``reduce_by_key`` is the table a keyed reduce maintains; ``running_reduce``
is that table's change stream in batch form: for every record, its key's
total after the record was applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from keyflow.sources.topics import distinct_records


def reduce_by_key(events: DataFrame, measure: str = "n") -> DataFrame:
    """Per key: ``total`` (sum of ``measure``, 64-bit, no wrapping),
    ``records``, latest ``ts_ms`` and greatest ``offset``.

    Null keys are dropped.  Copies of a record are removed first by a shuffle
    on the record id, which spreads evenly whatever the key distribution; the
    sum is then combined map-side, so a hot key adds one row per task to the
    second shuffle.
    """
    recs = distinct_records(events.where(F.col("key").isNotNull()))
    return recs.groupBy("key").agg(
        F.sum(measure).cast("long").alias("total"),
        F.count(F.lit(1)).alias("records"),
        F.max(epoch_millis("ts")).alias("ts_ms"),
        F.max("offset").alias("offset"),
    )


def running_reduce(
    events: DataFrame,
    measure: str = "n",
    distinct: bool = True,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """For each record (null keys dropped), its key's running ``total`` of
    ``measure`` over the key's records in ``(offset, partition)`` order up to
    and including this one, and ``ts_ms``, the greatest time among them.

    A key's records are ordered by log position, not time, because that is the
    order a reducer applies them in; the output time never goes back.
    """
    recs = events.where(F.col("key").isNotNull()).withColumn("_ts_ms", epoch_millis("ts"))
    scanned = ordered_scan(
        recs,
        by=["key"],
        order=["offset", "partition"],
        measures=[
            Running("total", "sum", measure),
            Running("ts_ms", "max", "_ts_ms"),
        ],
        split_on="offset",
        distinct=distinct,
        rows_per_chunk=rows_per_chunk,
    )
    return scanned.drop("_ts_ms")
