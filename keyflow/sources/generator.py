"""Load records for the five input topics, generated by Spark.

Expands the keys 1..n into one record per input topic, valued
``<letter>_<key>_<millis>``, the shape a load test publishes.  The work is a
``range`` and an ``explode``: no shuffle and nothing on the driver, so it
scales with the cluster.  Time is ``base_ms + key`` so runs repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input topics and the letter that starts their generated values.
LOAD_TOPICS = (("input-a", "a"), ("input-b", "b"), ("input-c", "c"), ("input-d", "d"), ("input-e", "e"))


def generate_records(spark: SparkSession, n: int, base_ms: int, partitions: int = 150) -> DataFrame:
    """``topic, partition, key, value, ts`` for keys 1..n in every input topic.

    ``partition`` is a hash of the key modulo ``partitions``, the same in every
    topic, so the generated topics are co-partitioned."""
    keys = spark.range(1, n + 1).withColumnRenamed("id", "k")
    pairs = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(letter).alias("letter")) for t, letter in LOAD_TOPICS])
    millis = F.lit(base_ms) + F.col("k")
    rows = keys.select("k", F.explode(pairs).alias("t"))
    key = F.col("k").cast("string")
    return rows.select(
        F.col("t.topic").alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        key.alias("key"),
        F.concat_ws("_", F.col("t.letter"), key, millis.cast("string")).alias("value"),
        F.timestamp_millis(millis).alias("ts"),
    )
