"""How far the application's published event time trails its inputs.

A continuous lookup has to wait for input that is late.  How long is read off the
published records: the progress of a source is the greatest event time that its
log partition had reached when the source record came, and a published record lags
by the progress of the furthest of its sources minus its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis
from keyflow.operators.joins import asof_join
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from keyflow.plans.primary import enrichment_table
from keyflow.sources.topics import distinct_records


def source_progress(records: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``records`` once each, with ``progress``: the greatest time in ms among the
    records of the partition up to and including this one, by offset."""
    timed = records.withColumn("t", epoch_millis("ts"))
    return ordered_scan(
        timed, by=["partition"], order=["offset"], measures=[Running("progress", "max", "t")], split_on="offset",
        distinct=True, rows_per_chunk=rows_per_chunk,
    )


def _lags(progress, ts_ms, topic: str, rows: DataFrame) -> DataFrame:
    lag = F.greatest(progress - ts_ms, F.lit(0))
    return rows.select(F.lit(topic).alias("topic"), "partition", lag.alias("lag"))


def lag_summary(lags: DataFrame, share: int = 99, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per topic and partition of ``lags`` (topic, partition, lag): records, the least
    lag that ``share`` percent of them do not exceed, and the greatest.

    Equal lags are counted before they move.  The percentile is exact and comes from
    a running sum of these counts, so no group is collected."""
    groups = ["topic", "partition"]
    counted = lags.groupBy(*groups, "lag").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    summed = ordered_scan(counted, by=groups, order=["lag"], measures=[Running("upto", "sum", "n")], split_on="lag", rows_per_chunk=rows_per_chunk)
    sizes = counted.groupBy(*groups).agg(F.sum("n").alias("records"), F.max("lag").alias("max_lag_ms"))
    enough = F.col("upto") * 100 >= F.col("records") * share
    return summed.join(sizes, groups).groupBy(*groups, "records", "max_lag_ms").agg(
        F.min(F.when(enough, F.col("lag"))).alias("p99_lag_ms")
    ).select(*groups, "records", "p99_lag_ms", "max_lag_ms")


def output_topic_lag(topics: dict[str, DataFrame], pairs: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Lag per output topic and partition (of the A, D or E record) over the whole
    history of the input ``topics``.  ``pairs`` are the correlated A and B records.

    The progress of C and E is stored, because the scans after it read it more than once."""
    a, b, c, d, e = (source_progress(topics[f"input-{t}"], rows_per_chunk) for t in "abcde")
    # The lookup carries the version's progress along with the value it tests.
    value = F.when(F.col("value").isNotNull(), F.col("progress").cast("string"))
    versions = enrichment_table(c).select("key", "partition", "offset", "ts", value.alias("value")).checkpoint()
    hits = asof_join(pairs.drop("value"), versions, "ts_ms", rows_per_chunk=rows_per_chunk).withColumn("c_progress", F.col("table_value").cast("bigint"))
    for side, df in (("a", a), ("b", b)):
        df = df.select(F.col("partition").alias(f"{side}_partition"), F.col("offset").alias(f"{side}_offset"), F.col("progress").alias(f"{side}_progress"))
        hits = hits.join(df, [f"{side}_partition", f"{side}_offset"])
    out_a = _lags(F.greatest("a_progress", "b_progress", "c_progress"), F.col("ts_ms"), "output-a", hits.withColumnRenamed("a_partition", "partition"))
    out_b = _lags(F.col("progress"), F.col("t"), "output-b", d.where(F.col("key").isNotNull()))
    # The time of a running total is the greatest of its key so far.
    keyed = e.where(F.col("key").isNotNull()).select("key", "partition", "offset", "t", "progress").checkpoint()
    totals = ordered_scan(
        keyed, by=["key"], order=["offset", "partition"], measures=[Running("ts_ms", "max", "t")],
        split_on="offset", rows_per_chunk=rows_per_chunk,
    )
    out_c = _lags(F.col("progress"), F.col("ts_ms"), "output-c", totals)
    return lag_summary(out_a.unionByName(out_b).unionByName(out_c), rows_per_chunk=rows_per_chunk)
