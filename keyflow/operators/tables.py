"""Changelog tables.

A table topic is an upsert log: for each key the record at the highest log
position ``(offset, partition)`` is current, whatever its timestamp, and a
null value (tombstone) deletes the key.  We keep two forms of a table:

* the **changelog**, one row per record with tombstones kept, which every
  table operator transforms row by row, and
* the **snapshot**, one row per live key, derived from a changelog.

Filters and mappers act on the changelog, so a value that fails a table filter
becomes a tombstone and an older passing value cannot resurface.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Predicate = Callable[[Column, Column], Column]
Mapper = Callable[[Column], Column]


def changelog(records: DataFrame) -> DataFrame:
    """A table topic's records as a changelog: records without a key are
    dropped (they cannot address a row); tombstones are kept."""
    return records.where(F.col("key").isNotNull())


def table_filter(log: DataFrame, predicate: Predicate) -> DataFrame:
    """Table filter: an update that fails ``predicate(key, value)`` deletes
    the key.  Tombstones bypass the predicate and stay tombstones."""
    value = F.col("value")
    keep = value.isNotNull() & F.coalesce(predicate(F.col("key"), value), F.lit(False))
    return log.withColumn("value", F.when(keep, value))


def table_map_values(log: DataFrame, mapper: Mapper) -> DataFrame:
    """Map live values; tombstones stay tombstones."""
    value = F.col("value")
    return log.withColumn("value", F.when(value.isNotNull(), mapper(value)))


def latest_per_key(
    log: DataFrame,
    order: tuple[str, ...] = ("offset", "partition"),
    carry: tuple[str, ...] = ("value", "ts"),
    key: str = "key",
) -> DataFrame:
    """Each key's record with the greatest ``order`` tuple, tombstones kept.

    A ``max`` over a struct that starts with the ordering columns.  It is a
    declarative aggregate, so Spark combines it map-side before the shuffle and
    a hot key costs one row per task, not one task for all its rows.  Copies of
    a record are identical, so no deduplication is needed first.
    """
    fields = [*order, *[c for c in carry if c not in order]]
    latest = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    return log.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in fields])


def snapshot(log: DataFrame, order: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """Current table: live keys with their current record (value, ts, offset)."""
    return latest_per_key(log, order).where(F.col("value").isNotNull())


def snapshot_as_of(log: DataFrame, as_of_ms: int) -> DataFrame:
    """The table as of event time ``as_of_ms``: per key, the version with the
    greatest ``(ts, offset, partition)`` among those with ``ts <= as_of_ms``.
    The time filter reaches the Parquet scan."""
    cutoff = F.timestamp_millis(F.lit(as_of_ms))
    versions = log.where(F.col("ts") <= cutoff)
    latest = latest_per_key(versions, order=("ts", "offset", "partition"))
    return latest.where(F.col("value").isNotNull())
