"""Reports on exported topics: volume, skew, disorder and co-partitioning.

These size and validate the streaming jobs: how many keys the state stores
hold, which keys are hot, how late records arrive, whether keys keep their log
partition across topics, and which keys make the windowed join quadratic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import base_key, epoch_millis
from keyflow.operators.joins import HOUR_MS
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from keyflow.operators.tables import latest_per_key
from keyflow.sources.topics import RECORD_ID, distinct_records

TABLE_TOPICS = ("input-c", "input-d")


def labelled(topics: dict[str, DataFrame]) -> DataFrame:
    """Union of several topics' records with a ``topic`` column."""
    frames = [df.select(F.lit(name).alias("topic"), *df.columns) for name, df in topics.items()]
    return reduce(DataFrame.unionByName, frames)


def distinct_labelled(topics: dict[str, DataFrame]) -> DataFrame:
    """Labelled records with copies removed, by ``(topic, partition, offset)``."""
    return distinct_records(labelled(topics), record_id=("topic", *RECORD_ID))


def key_activity_profile(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic and key: records, null values, first and last event time."""
    recs = distinct_labelled(topics).where(F.col("key").isNotNull())
    return recs.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min(epoch_millis("ts")).alias("first_ts_ms"),
        F.max(epoch_millis("ts")).alias("last_ts_ms"),
    )


def partition_offset_summary(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: rows (copies included), distinct records, offset
    and time range.  Copies are counted per record id first, which shuffles
    evenly; the per-partition totals are then combined map-side."""
    per_record = labelled(topics).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("ts").alias("_min_ts"),
        F.max("ts").alias("_max_ts"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min(epoch_millis("_min_ts")).alias("min_ts_ms"),
        F.max(epoch_millis("_max_ts")).alias("max_ts_ms"),
    )


def key_partition_violations(topics: dict[str, DataFrame]) -> DataFrame:
    """Keys seen under two or more partition numbers across all topics, with
    how many partition numbers and topics they occur in.  Distinct
    ``(key, topic, partition)`` triples are combined map-side first."""
    triples = (
        labelled(topics)
        .where(F.col("key").isNotNull())
        .select("key", "topic", "partition")
        .distinct()
    )
    per_key = triples.groupBy("key").agg(
        F.count_distinct("partition").alias("partitions"),
        F.count_distinct("topic").alias("topics"),
    )
    return per_key.where(F.col("partitions") >= 2)


def late_arrivals_by_partition(
    topics: dict[str, DataFrame],
    bound_ms: int = 9_000_000,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Event-time disorder per topic partition.

    A record's lateness is the greatest time among records earlier in the
    partition (smaller offset) minus its own time, floored at 0.  The running
    maximum is an ``ordered_scan`` over offsets, which splits large log
    partitions into offset ranges instead of sorting each in one task.
    """
    recs = labelled(topics).select("topic", "partition", "offset", epoch_millis("ts").alias("_t"))
    scanned = ordered_scan(
        recs,
        by=["topic", "partition"],
        order=["offset"],
        measures=[Running("_before", "max", "_t", inclusive=False)],
        split_on="offset",
        distinct=True,
        rows_per_chunk=rows_per_chunk,
    )
    lateness = F.greatest(F.coalesce(F.col("_before") - F.col("_t"), F.lit(0)), F.lit(0))
    return (
        scanned.withColumn("_late", lateness)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_late") > F.lit(bound_ms)).alias("late"),
            F.max("_late").cast("long").alias("max_lateness_ms"),
        )
    )


def partner_counts(
    events: DataFrame, others: DataFrame, group: str, within_ms: int, rows_per_chunk: int
) -> DataFrame:
    """Per ``key`` of ``events``, how many pairs its records form with records of
    ``others`` in the same ``group`` at most ``within_ms`` apart (column ``pairs``).

    For a record at time t the number of partners is
    ``#others(ts <= t + w) - #others(ts < t - w)``.  Both are a running count in
    time order, read at two probe rows per record, so the cost is a sort of both
    sides, not the product of their sizes.  Both need ``key``, ``group`` and ``_t``."""
    # side orders rows at equal times: lower probes (exclusive) before the other
    # records, upper probes (inclusive) after them.
    def marks(df: DataFrame, shift: int, side: int, sign: int) -> DataFrame:
        return df.select(
            F.col(group).alias("_group"), F.col("key"), (F.col("_t") + F.lit(shift)).alias("_t"),
            F.lit(side).alias("_side"), F.lit(int(sign == 0)).alias("_inc"), F.lit(sign).alias("_sign"),
        )

    seen = marks(others, 0, 1, 0)
    probes = marks(events, -within_ms, 0, -1).unionByName(marks(events, within_ms, 2, 1))
    scanned = ordered_scan(
        seen.unionByName(probes),
        by=["_group"],
        order=["_t", "_side"],
        measures=[Running("_so_far", "sum", "_inc")],
        split_on="_t",
        carry_from=seen,
        rows_per_chunk=rows_per_chunk,
    )
    pairs = F.sum(F.col("_sign") * F.coalesce("_so_far", F.lit(0))).cast("long")
    return scanned.where(F.col("_sign") != 0).groupBy("key").agg(pairs.alias("pairs"))


def _joinable(stream: DataFrame) -> DataFrame:
    """Key and time of the records that the windowed join can pair."""
    kept = stream.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return distinct_records(kept).select("key", epoch_millis("ts").alias("_t"))


def join_fanout_by_key(
    stream_a: DataFrame,
    stream_b: DataFrame,
    within_ms: int = HOUR_MS,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per key, how many pairs the windowed join of A and B produces, without
    producing them."""
    a, b = _joinable(stream_a), _joinable(stream_b)
    pairs = partner_counts(a, b, "key", within_ms, rows_per_chunk).where(F.col("pairs") > 0)
    a_counts = a.groupBy("key").agg(F.count(F.lit(1)).alias("a_records"))
    b_counts = b.groupBy("key").agg(F.count(F.lit(1)).alias("b_records"))
    return pairs.join(a_counts, "key").join(b_counts, "key").select(
        "key", "a_records", "b_records", "pairs"
    )


def key_variants(
    topics: dict[str, DataFrame], within_ms: int = HOUR_MS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Keys that differ from another key only in outer white space or leading
    zeros, with the pairs of A and B records that each one misses for it.

    Missed pairs are those of equal base keys less those of equal keys, counted
    from both sides without forming them.  The counts per key, and the A and B records
    whose keys have variants, are stored: each is used several times."""
    counts = distinct_labelled(topics).where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    counts = counts.withColumn("base_key", base_key("key")).checkpoint()
    shared = counts.groupBy("base_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("base_key")
    variants = counts.join(shared, "base_key")
    a, b = (
        _joinable(topics[t]).withColumn("base_key", base_key("key")).join(shared, "base_key", "left_semi").checkpoint()
        for t in ("input-a", "input-b")
    )
    alike = partner_counts(a, b, "base_key", within_ms, rows_per_chunk).unionByName(
        partner_counts(b, a, "base_key", within_ms, rows_per_chunk)
    )
    equal = partner_counts(a, b, "key", within_ms, rows_per_chunk).select("key", (-2 * F.col("pairs")).alias("pairs"))
    missed = alike.unionByName(equal).groupBy("key").agg(F.sum("pairs").alias("missed_pairs"))
    return variants.join(missed, "key", "left").select(
        "key", "base_key", "records", F.coalesce("missed_pairs", F.lit(0).cast("long")).alias("missed_pairs")
    )


def hot_keys(topics: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The ``top`` keys by record count in each topic, ties by key, with their
    share of all the topic's records (null keys included in the total).

    One count per ``(topic, key)`` (combined map-side) feeds both the ranking
    and the per-topic totals, so the copies are dropped and counted once.  The
    null key sorts after every real key, so it never takes a ranked place, and
    the rank filter becomes a per-task top-k before the shuffle
    (``WindowGroupLimit``): only ``top`` rows per task and topic move."""
    counts = distinct_labelled(topics).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    order = Window.partitionBy("topic").orderBy(
        F.col("key").isNull().asc(), F.col("records").desc(), F.col("key").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(
        (F.col("rank") <= top) & F.col("key").isNotNull()
    )
    # One total per topic: a handful of rows whatever the data size.
    return ranked.join(F.broadcast(totals), "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
    )


def live_key_estimate(topics: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Distinct keys per topic (HyperLogLog++, relative error ``rsd``) and,
    for table topics, live keys: keys whose current record is not a delete.

    The distinct estimate merges fixed-size sketches, so it needs no shuffle of
    keys.  Live keys need each key's current record; that per-key maximum is
    combined map-side and then counted exactly."""
    recs = labelled(topics).where(F.col("key").isNotNull())
    approx = recs.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )
    tables = {n: df for n, df in topics.items() if n in TABLE_TOPICS}
    if not tables:
        return approx.withColumn("approx_live_keys", F.lit(None).cast("double"))
    latest = latest_per_key(labelled(tables).where(F.col("key").isNotNull()).withColumn(
        "_k", F.struct("topic", "key")
    ), carry=("value",), key="_k")
    live = latest.groupBy(F.col("_k.topic").alias("topic")).agg(
        F.count_if(F.col("value").isNotNull()).cast("double").alias("approx_live_keys")
    )
    return approx.join(live, "topic", "left").select("topic", "approx_keys", "approx_live_keys")


def wire_decode_errors(wire: DataFrame) -> DataFrame:
    """Per topic of raw connector records: distinct records, null keys and
    values, and keys and values whose bytes are not valid UTF-8 (they decode
    with U+FFFD substitutions).  A rising count points at a producer writing
    another encoding."""
    recs = distinct_records(wire.drop("headers"), record_id=("topic", *RECORD_ID))

    def invalid(c: str):
        return F.col(c).isNotNull() & ~F.is_valid_utf8(F.col(c).cast("string"))

    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(invalid("key")).alias("invalid_keys"),
        F.count_if(invalid("value")).alias("invalid_values"),
    )


def catalog_conformance(catalog: DataFrame, topics: dict[str, DataFrame]) -> DataFrame:
    """Each exported input topic against the topic catalog: declared role,
    cleanup policy and partition count; partition numbers seen; rows whose
    partition number is outside ``0 .. partitions - 1``; and deletes (null
    values), which only a compacted table topic should carry.

    The catalog holds one row per topic, so it is broadcast to the scan."""
    cat = F.broadcast(catalog.select("topic", "role", "cleanup_policy", "partitions"))
    rows = labelled(topics).select("topic", "partition", "value").join(cat, "topic", "left")
    outside = (F.col("partition") < 0) | (F.col("partition") >= F.col("partitions"))
    return rows.groupBy("topic").agg(
        F.first("role").alias("role"),
        F.first("cleanup_policy").alias("cleanup_policy"),
        F.first("partitions").alias("partitions_declared"),
        F.count_distinct("partition").alias("partitions_seen"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("rows_outside"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def table_version_history(
    tables: dict[str, DataFrame], rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Every version of every key of the table topics, in log order, with the
    version that replaced it: ``topic, key, partition, offset, value, ts_ms,
    next_offset, next_ts_ms`` (the next two null for the current version).
    A version was current from its own log position to ``next_offset``.

    The next version is the smallest later position, a running minimum when
    the key's records are scanned from the end of the log backwards; the scan
    splits heavy keys like the other running aggregates.  Copies are dropped
    in the same shuffle; null keys are left out."""
    recs = labelled(tables).where(F.col("key").isNotNull()).select(
        "topic", "key", "partition", "offset", "value", epoch_millis("ts").alias("ts_ms"),
        (-F.col("offset")).alias("_back"),
        F.struct("offset", "partition", epoch_millis("ts").alias("ts_ms")).alias("_pos"),
    )
    scanned = ordered_scan(
        recs,
        by=["topic", "key"],
        order=["_back", F.col("partition").desc()],
        measures=[Running("_next", "min", "_pos", inclusive=False)],
        split_on="_back",
        distinct=True,
        rows_per_chunk=rows_per_chunk,
    )
    return scanned.select(
        "topic", "key", "partition", "offset", "value", "ts_ms",
        F.col("_next.offset").alias("next_offset"),
        F.col("_next.ts_ms").alias("next_ts_ms"),
    )
