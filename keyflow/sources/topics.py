"""Exported topics as record DataFrames.

An exported topic is a Parquet table of consumed records with the fixed
schema ``RECORD_SCHEMA``.  The schema is given, never inferred, so a file with
a drifting schema fails loudly instead of changing types downstream.

A connector may deliver a record more than once.  Redelivered copies are
identical in every column and share ``(partition, offset)``, the record's
position in the log, so that pair identifies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyflow.functions.text import epoch_millis

RECORD_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("key", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

# Topic names of the application's five inputs and three outputs, with the
# exported table that holds each input.
INPUT_TOPICS = {
    "input-a": "input_a",
    "input-b": "input_b",
    "input-c": "input_c",
    "input-d": "input_d",
    "input-e": "input_e",
}
OUTPUT_TOPICS = ("output-a", "output-b", "output-c")

RECORD_ID = ("partition", "offset")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported topic with the fixed record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an exported topic folder as a stream of records.

    New files dropped into ``path`` become new micro-batches; a checkpointed
    query resumes after the last file it committed.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(df: DataFrame, *cluster: str, record_id=RECORD_ID) -> DataFrame:
    """Keep one row per record, dropping redelivered copies.

    Copies agree in every column, so in batch this is a ``distinct`` over all
    columns: a hash aggregate whose map-side half already drops copies that
    share a task.  Without ``cluster`` it shuffles on the whole row.  With
    ``cluster`` columns (a key the next step groups or joins on) the rows are
    hash partitioned on those columns once and deduplicated inside each
    partition, so the following aggregate, join or window reuses that shuffle.

    On a stream, state is keyed by ``record_id`` alone so it stays small; a
    copy arriving in a later micro-batch is still dropped.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(record_id))
    if cluster:
        df = df.repartition(*cluster)
    return df.distinct()


def with_ts_ms(df: DataFrame, ts: str = "ts", name: str = "ts_ms") -> DataFrame:
    """Add event time as epoch milliseconds."""
    return df.withColumn(name, epoch_millis(F.col(ts)))
