"""Sink folders: where applications publish their output topics.

A sink folder holds Parquet files of records.  Appends are atomic per job
(file commit protocol) or per micro-batch (streaming file sink log), so a
reader never sees half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_sink(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write records to a sink folder; nulls (deletes, null keys) are kept."""
    df.write.mode(mode).parquet(path)


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a sink folder back with the schema it was written with."""
    return spark.read.schema(schema).parquet(path)


def read_sink_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Follow a sink folder as a stream (what a downstream consumer does)."""
    return spark.readStream.schema(schema).parquet(path)


def write_folders(df: DataFrame, root: str, *by: str, mode: str = "append") -> None:
    """Write each record under the folder of its values in the columns ``by``.

    ``partitionBy`` gives one ``column=<value>`` folder per value; readers that
    filter on the columns prune the others.  Rows are first gathered by folder, where
    Spark splits a large one over several tasks and joins small ones in one, so
    the number of files follows the data and not tasks times folders.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(root)


def route_by_topic(df: DataFrame, root: str, topic: str = "topic", mode: str = "append") -> None:
    """Write each record under the folder of the topic it names."""
    write_folders(df, root, topic, mode=mode)


def topic_folder(root: str, name: str) -> str:
    """The folder that :func:`route_by_topic` uses for topic ``name``."""
    return f"{root.rstrip('/')}/topic={name}"


def count_by_topic(df: DataFrame, topic: str = "topic") -> DataFrame:
    """Records and null values per topic of a routed record set."""
    return df.groupBy(topic).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


# Output records: key, value and event time, as an output topic carries them.
OUTPUT_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "key", "type": "string", "nullable": True, "metadata": {}},
            {"name": "value", "type": "string", "nullable": True, "metadata": {}},
            {"name": "ts", "type": "timestamp", "nullable": True, "metadata": {}},
        ],
    }
)

# Output records that keep the source record's log position.
POSITIONED_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "partition", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "offset", "type": "long", "nullable": True, "metadata": {}},
            {"name": "key", "type": "string", "nullable": True, "metadata": {}},
            {"name": "value", "type": "string", "nullable": True, "metadata": {}},
            {"name": "ts", "type": "timestamp", "nullable": True, "metadata": {}},
        ],
    }
)


def as_sink_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Project rows that carry ``ts_ms`` onto a sink schema with a ``ts``
    timestamp column."""
    cols = []
    for field in schema.fields:
        if field.name == "ts" and "ts" not in df.columns:
            cols.append(F.timestamp_millis(F.col("ts_ms")).alias("ts"))
        else:
            cols.append(F.col(field.name).cast(field.dataType))
    return df.select(*cols)


def from_sink_rows(df: DataFrame) -> DataFrame:
    """Replace the ``ts`` timestamp of sink rows with ``ts_ms``."""
    cols = [c for c in df.columns if c != "ts"]
    return df.select(*cols, F.unix_millis(F.col("ts")).alias("ts_ms"))


def publish(df: DataFrame, path: str, schema: StructType = OUTPUT_SCHEMA, mode: str = "append") -> None:
    """Append records carrying ``ts_ms`` to a sink folder."""
    write_sink(as_sink_rows(df, schema), path, mode)


def read_published(spark: SparkSession, path: str, schema: StructType = OUTPUT_SCHEMA) -> DataFrame:
    """Read a sink folder written by :func:`publish`, with ``ts_ms``."""
    return from_sink_rows(read_sink(spark, path, schema))
