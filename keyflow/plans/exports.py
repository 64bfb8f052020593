"""Topics prepared for other systems: daily deltas for a warehouse, records placed
for another cluster, and one analysis table of all events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis, trimmed_utf16_length, wrap_int32
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from keyflow.operators.tables import latest_per_key
from keyflow.plans.topic_health import distinct_labelled, labelled
from keyflow.sources.partitioner import key_partition

DAY_MS = 86_400_000
#: Rows that carry several running values of other tables take much more memory each.
WIDE_ROWS_PER_CHUNK = DEFAULT_ROWS_PER_CHUNK // 4


def daily_table_deltas(tables: dict[str, DataFrame]) -> DataFrame:
    """Net change of each key per UTC day: ``topic, day, key, change, old_value,
    new_value``.

    A key's state at the end of a day is its latest version by event time until
    then.  Versions are first reduced to the last of each key and day, which is
    combined before the shuffle, so the window that follows sees one row per day
    however often a key is written.  Days that end as they began give no row."""
    day = F.floor(epoch_millis("ts") / F.lit(DAY_MS)).cast("int")
    versions = labelled(tables).where(F.col("key").isNotNull()).withColumn("_at", F.struct("topic", "key", day.alias("day")))
    last = latest_per_key(versions, order=("ts", "offset", "partition"), carry=("value",), key="_at")
    by_key = Window.partitionBy("topic", "key").orderBy("day")
    states = last.select("_at.*", F.col("value").alias("new_value")).withColumn("old_value", F.lag("new_value").over(by_key))
    change = F.when(F.col("old_value").isNull(), "insert").when(F.col("new_value").isNull(), "delete").otherwise("update")
    return states.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "topic", F.date_from_unix_date("day").alias("day"), "key", change.alias("change"), "old_value", "new_value"
    )


def reload_topics(
    topics: dict[str, DataFrame], partitions: int = 150, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Every record with its place in a cluster of ``partitions`` partitions per topic.

    The partition is the one a producer's default partitioner picks for the key;
    records without a key keep their old number, modulo ``partitions``.  New offsets
    count from 0 without gaps, in the order of the old ones.  Partitions that hold
    more than ``rows_per_chunk`` records are numbered in several tasks."""
    keyless = F.col("source_partition") % F.lit(partitions)
    records = labelled(topics).select(
        "topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "key", "value", epoch_millis("ts").alias("ts_ms"), F.lit(1).alias("_one"),
    )
    placed = records.withColumn("partition", F.coalesce(key_partition("key", partitions), keyless).cast("int"))
    numbered = ordered_scan(
        placed,
        by=["topic", "partition"],
        order=["source_offset", "source_partition"],
        measures=[Running("_count", "sum", "_one")],
        split_on="source_offset",
        distinct=True,
        rows_per_chunk=rows_per_chunk,
    )
    return numbered.select(
        "topic", "source_partition", "source_offset", "partition", (F.col("_count") - 1).alias("offset"), "key", "value", "ts_ms"
    )


def events_with_context(topics: dict[str, DataFrame], rows_per_chunk: int = WIDE_ROWS_PER_CHUNK) -> DataFrame:
    """All A, B and E events, each with its key's C value, D value and total of
    trimmed E lengths as of the event's time.

    The three lookups are one scan of each key in time order: table versions and
    lengths come before the events of the same time and leave a running value.
    Events without a key have no context and skip the scan."""
    streams = {t: topics[t] for t in ("input-a", "input-b", "input-e")}
    event = ["topic", "partition", "offset", "key", "value", epoch_millis("ts").alias("ts_ms")]
    events = labelled(streams).select(*event, F.lit(1).alias("_side"))

    sources = labelled({t: topics[t] for t in ("input-c", "input-d", "input-e")}).where(F.col("key").isNotNull())
    version = F.struct(epoch_millis("ts").alias("t"), "offset", "partition", "value")
    context = sources.select(
        "topic", "partition", "offset", "key", epoch_millis("ts").alias("ts_ms"), F.lit(0).alias("_side"),
        F.when(F.col("topic") == "input-c", version).alias("_c"),
        F.when(F.col("topic") == "input-d", version).alias("_d"),
        F.when(F.col("topic") == "input-e", trimmed_utf16_length("value")).alias("_n"),
    )
    scanned = ordered_scan(
        events.where(F.col("key").isNotNull()).unionByName(context, allowMissingColumns=True),
        by=["key"],
        order=["ts_ms", "_side"],
        # The greatest length tells a total of 0 from no records at all.
        measures=[Running("c", "max", "_c"), Running("d", "max", "_d"), Running("total", "sum", "_n"), Running("any", "max", "_n")],
        split_on="ts_ms",
        distinct=True,
        carry_from=context,
        rows_per_chunk=rows_per_chunk,
    ).where(F.col("_side") == 1)
    columns = ["topic", "partition", "offset", "key", "value", "ts_ms"]
    found = scanned.select(
        *columns, F.col("c.value").alias("c_value"), F.col("d.value").alias("d_value"),
        F.when(F.col("any").isNotNull(), wrap_int32("total")).alias("e_total"),
    )
    keyless = distinct_labelled({t: df.where(F.col("key").isNull()) for t, df in streams.items()}).select(*event)
    return found.unionByName(keyless, allowMissingColumns=True)
