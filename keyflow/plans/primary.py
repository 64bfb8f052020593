"""The primary application: three independent dataflows over five topics.

* ``correlate_and_enrich`` (A, B, C to output-a): keep A and B events whose
  value contains ``1``, upper-case them, pair A with B events of the same key
  within an hour, and append table C's value as of the pair's time.
* ``table_changelog`` (D to output-b): every change of table D, upper-cased,
  deletes kept.
* ``running_length`` (E to output-c): each key's running total of trimmed
  value lengths, as text.

All functions take and return DataFrames with the record schema; reading and
writing topics is left to the jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import (
    contains_literal,
    epoch_millis,
    trimmed_utf16_length,
    upper_full,
    wrap_int32,
)
from keyflow.operators.aggregates import reduce_by_key, running_reduce
from keyflow.operators.joins import HOUR_MS, asof_join, windowed_join
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK
from keyflow.operators.streams import keep_containing, map_values
from keyflow.operators.tables import changelog, table_filter, table_map_values
from keyflow.plans.topic_health import distinct_labelled
from keyflow.sources.topics import RECORD_ID, distinct_records

RECORD_COLUMNS = ["partition", "offset", "key", "value", "ts_ms"]


def normalized_lane(records: DataFrame, needle: str = "1") -> DataFrame:
    """Filter-and-normalize lane: keep values containing ``needle`` (tested
    on the original value), then upper-case them.  Null keys pass."""
    return map_values(keep_containing(records, needle), upper_full)


def enrichment_table(table_c: DataFrame, needle: str = "1") -> DataFrame:
    """Table C as the flagship job sees it: its changelog after the table
    filter (failing updates become deletes) and upper-casing."""
    log = changelog(table_c)
    log = table_filter(log, lambda _k, v: contains_literal(v, needle))
    return table_map_values(log, upper_full)


def correlated_pairs(
    stream_a: DataFrame,
    stream_b: DataFrame,
    needle: str = "1",
    within_ms: int = HOUR_MS,
    bucket_ms: int | None = None,
) -> DataFrame:
    """First stage of the flagship job: normalized A and B events of one key
    whose times differ by at most ``within_ms``, one row per pair, value = A
    then B, time = the later of the two."""
    lane_a = normalized_lane(stream_a.where(F.col("key").isNotNull()), needle)
    lane_b = normalized_lane(stream_b.where(F.col("key").isNotNull()), needle)
    return pair_rows(windowed_join(lane_a, lane_b, within_ms=within_ms, bucket_ms=bucket_ms))


def pair_rows(pairs: DataFrame) -> DataFrame:
    """Joined A and B records as one row per pair: value = A then B, time = the later."""
    return pairs.select(
        "a_partition",
        "a_offset",
        "b_partition",
        "b_offset",
        "key",
        F.concat("a_value", "b_value").alias("value"),
        F.greatest("a_ts_ms", "b_ts_ms").alias("ts_ms"),
    )


def enrich_pairs(
    pairs: DataFrame,
    table_c: DataFrame,
    needle: str = "1",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Second stage: look each pair up in the filtered table C as of the
    pair's time and append the table's value; no live version, no row."""
    hits = asof_join(pairs, enrichment_table(table_c, needle), "ts_ms", rows_per_chunk=rows_per_chunk)
    return hits.select("key", F.concat("value", "table_value").alias("value"), "ts_ms")


def correlate_and_enrich(
    stream_a: DataFrame,
    stream_b: DataFrame,
    table_c: DataFrame,
    needle: str = "1",
    within_ms: int = HOUR_MS,
    bucket_ms: int | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The flagship dataflow: ``key, value, ts_ms`` for output-a.

    The pairs are materialized between the two stages (by default a reliable
    ``checkpoint`` in the shared checkpoint folder): the lookup sizes its key
    groups with one pass and scans them with another, and both then read the
    stored pairs instead of repeating the windowed join.  A job may pass its
    own ``materialize`` that writes the pairs to an intermediate folder."""
    pairs = correlated_pairs(stream_a, stream_b, needle, within_ms, bucket_ms)
    pairs = materialize(pairs) if materialize is not None else pairs.checkpoint()
    return enrich_pairs(pairs, table_c, needle, rows_per_chunk)


def table_changelog(table_d: DataFrame) -> DataFrame:
    """Every change of table D, values upper-cased, deletes kept as nulls.
    Records without a key are dropped; copies of a record appear once."""
    log = distinct_records(changelog(table_d))
    log = table_map_values(log, upper_full)
    return log.select("partition", "offset", "key", "value", epoch_millis("ts").alias("ts_ms"))


def trimmed_lengths(stream_e: DataFrame) -> DataFrame:
    """Per record of E (null keys included): the trimmed UTF-16 length ``n``
    that the running total adds."""
    recs = distinct_records(stream_e)
    return recs.select("partition", "offset", "key", trimmed_utf16_length("value").alias("n"))


def running_length(stream_e: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each E record with a key: the key's running total of trimmed
    lengths in log order, wrapped to 32 bits and written as text."""
    lengths = stream_e.select(
        "partition", "offset", "ts", "key", trimmed_utf16_length("value").alias("n")
    )
    running = running_reduce(lengths, "n", rows_per_chunk=rows_per_chunk)
    return running.select(
        "partition",
        "offset",
        "key",
        wrap_int32("total").cast("string").alias("value"),
        "ts_ms",
    )


def length_totals(stream_e: DataFrame) -> DataFrame:
    """The reduce state of ``running_length``: per key the 64-bit total of
    trimmed lengths, record count, latest time and greatest offset."""
    lengths = stream_e.select(
        "partition", "offset", "ts", "key", trimmed_utf16_length("value").alias("n")
    )
    return reduce_by_key(lengths, "n")


def stream_table_join(
    events: DataFrame, table: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Enrich each event (non-null key and value) with the table's value as of
    the event's time: ``partition, offset, key, value, ts_ms`` where value is
    the event's value followed by the table's."""
    ev = events.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "key", "value", epoch_millis("ts").alias("ts_ms")
    )
    hits = asof_join(ev, changelog(table), "ts_ms", distinct=True, rows_per_chunk=rows_per_chunk)
    return hits.select(
        "partition", "offset", "key", F.concat("value", "table_value").alias("value"), "ts_ms"
    )


def primary_outputs(
    stream_a: DataFrame,
    stream_b: DataFrame,
    table_c: DataFrame,
    table_d: DataFrame,
    stream_e: DataFrame,
) -> dict[str, DataFrame]:
    """The three output topics of the primary application, each as
    ``key, value, ts_ms``.  The parts share no state."""
    return {
        "output-a": correlate_and_enrich(stream_a, stream_b, table_c),
        "output-b": table_changelog(table_d).select("key", "value", "ts_ms"),
        "output-c": running_length(stream_e).select("key", "value", "ts_ms"),
    }


def enrichment_miss_reasons(
    pairs: DataFrame,
    table_c: DataFrame,
    needle: str = "1",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Why each correlated pair did or did not get table C's value.

    ``reason`` is ``enriched`` (the version at the pair's time passes the
    table filter), ``deleted`` (that version is a delete), ``filtered`` (its
    value fails the filter), ``written_later`` (the key's first version comes
    after the pair) or ``absent`` (the key never occurs in C).  Rows with
    ``enriched`` are exactly the flagship job's output rows.

    The lookup is the same as-of scan as the flagship job, over the raw
    changelog, keeping unmatched pairs; key presence is a map-side combined
    distinct of C's keys joined on the key."""
    versions = changelog(table_c)
    looked_up = asof_join(pairs, versions, "ts_ms", keep_unmatched=True, rows_per_chunk=rows_per_chunk)
    c_keys = versions.select("key").distinct().withColumn("_in_c", F.lit(True))
    joined = looked_up.join(c_keys, "key", "left")
    value = F.col("table_value")
    reason = (
        F.when(F.col("table_found") & value.isNull(), F.lit("deleted"))
        .when(F.col("table_found") & contains_literal(value, needle), F.lit("enriched"))
        .when(F.col("table_found"), F.lit("filtered"))
        .when(F.col("_in_c"), F.lit("written_later"))
        .otherwise(F.lit("absent"))
    )
    return joined.select(
        "a_partition", "a_offset", "b_partition", "b_offset", "key", "ts_ms", reason.alias("reason")
    )


def trace_input_records(
    stream_a: DataFrame,
    stream_b: DataFrame,
    pairs: DataFrame,
    table_c: DataFrame,
    needle: str = "1",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """How far each A and B record got in the flagship job.

    ``pairs`` are the job's correlated pairs.  One row per record with the pairs
    it is part of, the output rows these gave, and an ``outcome``: ``filtered``,
    ``null key``, ``unpaired``, ``not enriched`` or ``published``."""
    looked_up = asof_join(
        pairs, enrichment_table(table_c, needle), "ts_ms", keep_unmatched=True, rows_per_chunk=rows_per_chunk
    )

    def member(topic: str, side: str):
        return F.struct(
            F.lit(topic).alias("topic"), F.col(f"{side}_partition").alias("partition"), F.col(f"{side}_offset").alias("offset")
        )

    members = looked_up.select(F.explode(F.array(member("input-a", "a"), member("input-b", "b"))).alias("_m"), "table_value")
    used = members.groupBy("_m").agg(F.count(F.lit(1)).alias("pairs"), F.count("table_value").alias("outputs"))
    records = distinct_labelled({"input-a": stream_a, "input-b": stream_b})
    traced = records.join(used.select("_m.*", "pairs", "outputs"), ["topic", *RECORD_ID], "left")
    traced = traced.fillna(0, ["pairs", "outputs"])
    outcome = (
        F.when(~F.coalesce(contains_literal("value", needle), F.lit(False)), "filtered")
        .when(F.col("key").isNull(), "null key")
        .when(F.col("pairs") == 0, "unpaired")
        .when(F.col("outputs") == 0, "not enriched")
        .otherwise("published")
    )
    return traced.select("topic", "partition", "offset", "key", "pairs", "outputs", outcome.alias("outcome"))
