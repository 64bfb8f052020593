"""Dataflows that bring their results up to date with every micro-batch.

Each step takes the new rows of one micro-batch, meets them with what the ledger
holds from earlier ones, and stores what changed.  The joins and scans are those of
the batch jobs, so a hot key is split in the same way, and the result after all
input is the batch job's, whatever the order of arrival, the batch boundaries and
the restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import epoch_millis, trimmed_utf16_length, wrap_int32
from keyflow.operators.aggregates import running_reduce
from keyflow.operators.joins import HOUR_MS, windowed_join
from keyflow.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, ordered_scan
from keyflow.sources.topics import RECORD_SCHEMA
from keyflow.streaming.ledger import FIRST_RUN, Combine, Ledger

PAIR_ID = ("a_partition", "a_offset", "b_partition", "b_offset")
RECORD_ID = ("partition", "offset")
VERSION_SCHEMA = "key string, ts timestamp, offset bigint, partition int, value string, batch bigint"


def labelled(streams: dict[str, DataFrame]) -> DataFrame:
    """Several topics as one stream of records with their ``topic``.

    One query then sees all of them, and one commit covers them."""
    parts = [df.select(F.lit(topic).alias("topic"), *RECORD_SCHEMA.fieldNames()) for topic, df in streams.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def of_topic(rows: DataFrame, topic: str) -> DataFrame:
    return rows.where(F.col("topic") == topic).drop("topic")


# ---------------------------------------------------------------- windowed join


def new_pairs(ledger: Ledger, left: DataFrame, right: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Pairs of one key, at most ``within_ms`` apart, that the new rows of either
    side make with all rows so far: ``windowed_join``'s columns.

    Of the stored rows only those within reach of the new rows' times are read."""
    columns = ["key", "partition", "offset", "value", "ts"]
    sides = {name: df.where(F.col("key").isNotNull()).select(*columns) for name, df in (("left", left), ("right", right))}
    stored = {name: ledger.read(name, df.schema) for name, df in sides.items()}
    fresh = {name: ledger.add(name, df) for name, df in sides.items()}

    def near(rows: DataFrame, others: DataFrame) -> DataFrame:
        first, last = others.agg(F.min(epoch_millis("ts")), F.max(epoch_millis("ts"))).first()
        if first is None:
            return rows.limit(0)
        return rows.where(F.col("ts").between(F.timestamp_millis(F.lit(first - within_ms)), F.timestamp_millis(F.lit(last + within_ms + 1))))

    old_right, old_left = near(stored["right"], fresh["left"]), near(stored["left"], fresh["right"])
    join = lambda a, b: windowed_join(a, b, within_ms, distinct=False)
    return join(fresh["left"], fresh["right"].unionByName(old_right)).unionByName(join(old_left, fresh["right"]))


# ---------------------------------------------------------------- as-of lookup


def latest_change(identity: tuple[str, ...]) -> Combine:
    """Reduces changes to the last one, by ``batch``, of each ``identity``."""

    def combine(changes: DataFrame) -> DataFrame:
        rest = [c for c in changes.columns if c not in (*identity, "batch")]
        last = changes.groupBy(*identity).agg(F.max(F.struct("batch", *rest)).alias("_last"))
        return last.select(*identity, "_last.*").select(*changes.columns)

    return combine


def lookup_changes(
    ledger: Ledger,
    events: DataFrame,
    versions: DataFrame,
    identity: tuple[str, ...],
    correct: bool = True,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Look new ``events`` up in a changelog table, and earlier ones again whose
    answer new ``versions`` of the table may change.

    Events have the columns ``identity``, key, value and ts_ms.  Returns and stores
    one row for each answer that differs from the last one given: the event's columns,
    with the table's value appended to ``value``; ``change``, which is insert, replace
    or retract (then value is null); and the micro-batch.  An answer of a bounded first
    run is also given again when it comes to rest on a later version of equal value, so
    its micro-batch tells whether anything later had a part in it.  Without ``correct``
    an answer stands as first given, and events are not kept."""
    columns = [*identity, "key", "value", "ts_ms"]
    events = events.where(F.col("key").isNotNull()).select(*columns)
    now = ledger.batch_id
    new_versions = versions.where(F.col("key").isNotNull()).select("key", "ts", "offset", "partition", "value")
    new_versions = ledger.add("versions", new_versions.withColumn("batch", F.lit(now).cast("bigint")))
    if correct:
        since = new_versions.groupBy("key").agg(F.min(epoch_millis("ts")).alias("since"))
        again = ledger.read("events", events.schema).join(since, "key").where("ts_ms >= since")
        again = ledger.keep("again", again.select(*columns, F.lit(True).alias("answered")))
        asked = ledger.add("events", events).withColumn("answered", F.lit(False)).unionByName(again)
    else:
        asked = ledger.keep("asked", events.withColumn("answered", F.lit(False)))

    version = F.struct(epoch_millis("ts").alias("t"), "offset", "partition", "value", "batch")
    table = ledger.read("versions", VERSION_SCHEMA).join(asked.select("key").distinct(), "key", "left_semi")
    table = table.select(
        "key", epoch_millis("ts").alias("t"), F.lit(0).alias("side"), version.alias("version"),
        F.when(F.col("batch") < now, version).alias("known"),
    )
    event = F.struct(*[c for c in columns if c != "key"], "answered")
    rows = asked.select("key", F.col("ts_ms").alias("t"), F.lit(1).alias("side"), event.alias("event"))
    scanned = ordered_scan(
        rows.unionByName(table, allowMissingColumns=True),
        by=["key"],
        order=["t", "side"],
        measures=[Running("found", "max", "version"), Running("before", "max", "known")],
        split_on="t",
        carry_from=table,
        rows_per_chunk=rows_per_chunk,
    ).where("side = 1")
    old = F.when(F.col("event.answered"), F.col("before.value"))
    new = F.col("found.value")
    change = F.when(new.isNull(), "retract").when(old.isNull(), "insert").otherwise("replace")
    moved = old.isNotNull() & new.isNotNull() & (F.col("before.batch") <= FIRST_RUN) & (F.col("found.batch") > FIRST_RUN)
    changed = scanned.where(~new.eqNullSafe(old) | moved).select(
        *[F.col(f"event.{c}") if c != "key" else F.col(c) for c in columns if c != "value"],
        F.concat("event.value", new).alias("value"),
        change.alias("change"),
        F.lit(now).cast("bigint").alias("batch"),
    )
    return ledger.add("changes", changed.select(*columns, "change", "batch"), latest_change(identity))


def standing_answers(ledger: Ledger, identity: tuple[str, ...], *more: str) -> DataFrame:
    """What a reader of all changes so far is left with: one row per event that has
    an answer.  ``more`` may name ``change`` and ``batch``, those of the last change."""
    ids = ", ".join(f"{c} {'int' if c.endswith('partition') else 'bigint'}" for c in identity)
    changes = ledger.read("changes", f"{ids}, key string, value string, ts_ms bigint, change string, batch bigint")
    return latest_change(identity)(changes).where(F.col("value").isNotNull()).select(*identity, "key", "value", "ts_ms", *more)


def hold_back(ledger: Ledger, events: DataFrame, versions: DataFrame, delay_ms: int, end: bool = False) -> DataFrame:
    """Those new and waiting events that are due.

    An event is due once the events and the table have both come ``delay_ms`` past
    it, or at the ``end`` of the input; the others wait in the ledger."""
    waiting = ledger.read("waiting", events.schema).unionByName(events)
    for side, times in (("events_to", events.select(F.max("ts_ms"))), ("versions_to", versions.select(F.max(epoch_millis("ts"))))):
        latest = times.first()[0]
        if latest is not None:
            ledger.numbers[side] = max(latest, ledger.numbers.get(side, latest))
    reached = [ledger.numbers.get(side) for side in ("events_to", "versions_to")]
    due = F.lit(True) if end else F.lit(False) if None in reached else F.col("ts_ms") <= min(reached) - delay_ms
    waiting = ledger.keep("held", waiting.withColumn("due", due))
    ledger.replace("waiting", waiting.where("not due").drop("due"))
    return waiting.where("due").drop("due")


# ---------------------------------------------------------------- totals and tables


def sum_lengths(parts: DataFrame) -> DataFrame:
    """Add up rows of (key, total, ts_ms, offset) per key."""
    return parts.groupBy("key").agg(F.sum("total").alias("total"), F.max("ts_ms").alias("ts_ms"), F.max("offset").alias("offset"))


TOTALS_SCHEMA = "key string, total bigint, ts_ms bigint, offset bigint"


def new_lengths(records: DataFrame) -> DataFrame:
    """Per key the trimmed lengths that new records add."""
    rows = records.where(F.col("key").isNotNull())
    return sum_lengths(rows.select("key", trimmed_utf16_length("value").cast("bigint").alias("total"), epoch_millis("ts").alias("ts_ms"), "offset"))


def running_totals(ledger: Ledger, records: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each new record with a key, its key's total of trimmed lengths so far:
    ``partition, offset, key, value`` (32 bits, as text) and ``ts_ms``.

    The running sum of the new records starts from the totals that earlier
    micro-batches left.  A key's records have to arrive in log order."""
    lengths = records.select("partition", "offset", "ts", "key", trimmed_utf16_length("value").alias("n"))
    running = running_reduce(lengths, "n", distinct=False, rows_per_chunk=rows_per_chunk)
    before = sum_lengths(ledger.read("totals", TOTALS_SCHEMA)).select("key", F.col("total").alias("start"), F.col("ts_ms").alias("until"))
    total = F.col("total") + F.coalesce("start", F.lit(0))
    out = running.join(before, "key", "left").select(
        "partition", "offset", "key", wrap_int32(total).cast("string").alias("value"), F.greatest("ts_ms", "until").alias("ts_ms")
    )
    out = ledger.add("running", out)
    ledger.add("totals", new_lengths(records), sum_lengths)
    return out
