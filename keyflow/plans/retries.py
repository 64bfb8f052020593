"""What the published outputs owe to records that the producer wrote twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import trimmed_utf16_length
from keyflow.operators.joins import HOUR_MS, asof_join, windowed_join
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK
from keyflow.operators.streams import keep_containing
from keyflow.plans.primary import enrichment_table
from keyflow.plans.topic_health import distinct_labelled


def producer_retry_impact(
    topics: dict[str, DataFrame],
    needle: str = "1",
    within_ms: int = HOUR_MS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per key with repeated records: ``repeats``, and the enriched rows, table changes
    and trimmed length that exist only because of them.

    A repeat has the partition, key, value and time of a record at a smaller offset.
    Records are reduced to one per such group with its number of copies.  A pair of
    groups with m and n copies gives m * n enriched rows where one would do, so only
    pairs with a repeat on either side are formed, and each of them once."""
    written = distinct_labelled({t: topics[t] for t in ("input-a", "input-b", "input-d", "input-e")})
    groups = written.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key", "value", "ts").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")
    )
    groups = groups.checkpoint()
    extra = F.col("copies") - 1
    of = lambda topic, amount: F.when(F.col("topic") == topic, amount).otherwise(F.lit(0)).cast("long")
    repeated = groups.where("copies > 1").select(
        "key", extra.alias("repeats"), F.lit(0).cast("long").alias("extra_enriched"),
        of("input-d", extra).alias("extra_changes"), of("input-e", extra * trimmed_utf16_length("value")).alias("extra_length"),
    )

    # The join carries each group's number of copies in place of its value.
    a, b = (
        keep_containing(groups.where(F.col("topic") == t), needle).withColumn("value", F.col("copies"))
        for t in ("input-a", "input-b")
    )
    join = lambda a, b: windowed_join(a, b, within_ms=within_ms, distinct=False)
    pairs = join(a.where("copies > 1"), b).unionByName(join(a.where("copies = 1"), b.where("copies > 1")))
    pairs = pairs.groupBy("key", F.greatest("a_ts_ms", "b_ts_ms").alias("ts_ms")).agg(
        F.sum(F.col("a_value") * F.col("b_value") - 1).alias("extra_enriched")
    )
    enriched = asof_join(pairs.checkpoint(), enrichment_table(topics["input-c"], needle), rows_per_chunk=rows_per_chunk)

    parts = [repeated, enriched.select("key", "extra_enriched")]
    amounts = ["repeats", "extra_enriched", "extra_changes", "extra_length"]
    total = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return total.groupBy("key").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in amounts])
