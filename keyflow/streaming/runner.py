"""Starting, finishing and sinking streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk,
    checkpointed incrementally) instead of the JVM heap.  Dedup sets, tables
    and totals grow with the number of keys and records, so heap state would
    not survive at scale.  Applies to queries started afterwards."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a folder of Parquet files as a stream; ``file_glob`` restricts
    it to matching file names (a table exported as one file)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow an exported table: one Parquet file, or a folder that may grow.

    The last letter stands in brackets because a file source accepts a single
    file only through a pattern.  A table that does not exist is an error."""
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    spark.read.schema(schema).parquet(path)
    return stream_files(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def _trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def unique_name(name: str) -> str:
    """Query names must be unique among a session's active queries."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    partition_by: tuple[str, ...] = (),
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Append a stream to a Parquet sink folder, exactly once per record."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(unique_name(name))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).start()


def start_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    output_mode: str = "append",
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Call ``write_batch(rows, batch_id)`` for every micro-batch.

    A micro-batch replayed after a failure comes with the same id and rows."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(unique_name(name))
    )
    return _trigger(writer, available_now, interval).start()


def start_changes(
    df: DataFrame,
    root: str,
    checkpoint: str,
    name: str,
    output_mode: str = "update",
    available_now: bool = True,
    interval: str = "30 seconds",
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch of an updating stream (aggregates, tables) to
    ``root/batch_id=<id>``, overwriting that folder.

    Parquet file sinks take append mode only, so changed rows go through
    ``foreachBatch``.  A micro-batch replayed after a failure gets the same id
    and the same rows, and overwriting its folder makes the replay harmless.
    ``after_batch`` is called once a micro-batch has been written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if after_batch is not None:
            after_batch()

    return start_batches(df, write_batch, checkpoint, name, output_mode, available_now, interval)


def finish(*queries: StreamingQuery) -> None:
    """Wait for finite (available-now) queries; re-raise the first failure.

    Each query is left to end by itself, so one failure does not cut short the
    others."""
    failures = []
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException as e:
            failures.append(e)
    if failures:
        raise failures[0]


def latest_changes(spark: SparkSession, root: str, schema: StructType, key: str = "key") -> DataFrame:
    """Each key's last emitted row in a :func:`start_changes` folder: the row
    from the highest batch id.  This is the table a downstream reader sees
    after all batches so far."""
    full = StructType([*schema.fields]).add("batch_id", "long")
    rows = spark.read.schema(full).parquet(root)
    data = [c for c in schema.fieldNames() if c != key]
    latest = rows.groupBy(key).agg(F.max(F.struct("batch_id", *data)).alias("_last"))
    return latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in data])


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Input rows that the query's stateful operators dropped as later than
    the watermark, over the progress reports Spark still holds.  A continuous
    join or lookup loses exactly these rows, so alert on a non-zero value."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
