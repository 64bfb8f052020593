"""Raw connector records: bytes on the wire to string records.

``WIRE_SCHEMA`` is the record shape a Kafka source delivers (plus headers).
Decoding never fails: invalid UTF-8 is repaired with one U+FFFD per maximal
ill-formed subsequence, the substitution the Unicode Standard recommends, and
valid text is passed through exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WIRE_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField(
            "headers",
            ArrayType(
                StructType(
                    [
                        StructField("key", StringType(), True),
                        StructField("value", BinaryType(), True),
                    ]
                )
            ),
            True,
        ),
    ]
)

WIRE_RECORD_ID = ("topic", "partition", "offset")


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing ill-formed sequences with U+FFFD.

    The cast to string keeps the raw bytes; ``make_valid_utf8`` then repairs
    them.  ``decode(..., 'UTF-8')`` would raise on bad bytes instead.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(c.cast("string"))


def read_wire(spark: SparkSession, path: str) -> DataFrame:
    """Read captured connector records with the fixed connector schema."""
    return spark.read.schema(WIRE_SCHEMA).parquet(path)


def read_wire_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of captured connector records as a stream."""
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decode_wire(df: DataFrame) -> DataFrame:
    """Project connector records to decoded string records.

    Works on a Kafka source DataFrame as well as on a captured file: both have
    ``key``/``value`` bytes, ``topic``, ``partition``, ``offset``,
    ``timestamp`` and ``timestampType``.  Headers are dropped.
    """
    return df.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("timestamp").alias("ts"),
        F.col("timestampType").alias("timestamp_type"),
    )


def kafka_source_options(
    bootstrap_servers: str, topics: list[str] | tuple[str, ...], starting: str = "earliest"
) -> dict[str, str]:
    """Options for ``spark.read(Stream).format("kafka")`` that read whole topics
    from the earliest offset, as a new consumer application does.  Pass the
    loaded DataFrame to :func:`decode_wire`."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }


def kafka_sink_frame(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Shape records (``key``, ``value``, ``ts`` and optionally ``topic``) for
    ``write(Stream).format("kafka")``: key and value as UTF-8 bytes, nulls
    kept (a null value is a tombstone), and the event time in a ``ts_ms``
    header because the Kafka sink sets its own record timestamp.  Without
    ``topic`` each row goes to the topic it names."""
    cols = [
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.array(
            F.struct(
                F.lit("ts_ms").alias("key"),
                F.unix_millis(F.col("ts")).cast("string").cast("binary").alias("value"),
            )
        ).alias("headers"),
    ]
    cols.append(F.lit(topic).alias("topic") if topic else F.col("topic"))
    return records.select(*cols)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: list[str] | tuple[str, ...], starting: str = "earliest"
) -> DataFrame:
    """Follow Kafka topics as decoded string records (``topic, partition,
    offset, key, value, ts, timestamp_type``).  Needs the Kafka connector on
    the classpath."""
    raw = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topics, starting)).load()
    return decode_wire(raw)
