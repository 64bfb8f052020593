"""Running aggregates in log order that stay balanced when one group is huge.

``Window.partitionBy(group).orderBy(position)`` puts a whole group into one
task.  When one key (or one log partition) holds a third of all rows, that
task is the job.  ``ordered_scan`` splits heavy groups into chunks of
consecutive positions and computes a two-level prefix:

1. A cheap aggregate counts rows per group.  Only when a group has more than
   ``rows_per_chunk`` rows, position ranges are looked at: heavy groups are cut
   into equal ranges that would hold about that many rows if positions were
   spread evenly.  Ranges that still hold over twice as many are cut again by
   their own positions, until all fit or hold a single position.  The tables of
   cuts have at most ``rows / rows_per_chunk`` rows; each is stored once, and
   broadcast only when that count is under ``broadcast_limit``.
2. Rows are hash partitioned once on ``(group, chunk)``.  Chunk totals of the
   heavy groups are aggregated, a small window over them gives every chunk
   of a heavy group the total of all chunks before it (the carry), and the
   carry is joined back on ``(group, chunk)`` without moving the rows again.
   When no group is heavy, all of this reduces to one shuffle on the group
   and one window.
3. A window per ``(group, chunk)`` adds the running value inside the chunk to
   its carry.

Inputs of more than ``rows_per_chunk`` rows are spread over so many tasks that each
scans about that many at most, so a task's memory does not grow with the input.

Chunks are ranges of the leading ordering column, so chunk order agrees with
row order and equal positions never straddle two chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1 << 20
DEFAULT_BROADCAST_LIMIT = 200_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``"sum"``, ``"max"`` or ``"min"`` of ``column``
    over the rows before the current one, and the current one when
    ``inclusive``.  The result goes to column ``name``."""

    name: str
    kind: str
    column: str
    inclusive: bool = True


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _cut(df: DataFrame, keys: list[str], split_on: str, cuts: DataFrame) -> DataFrame:
    """Set ``_chunk`` to the start of each row's range where ``cuts`` has the row's ``keys``."""
    past = F.col(split_on) - F.col("_lo")
    start = (F.col("_lo") + past - past % F.col("_width")).cast("long")
    return df.join(cuts, on=keys, how="left").withColumn("_chunk", F.coalesce(start, "_chunk")).drop("_lo", "_width")


def _oversized(df: DataFrame, keys: list[str], split_on: str, rows_per_chunk: int, limit: int) -> DataFrame:
    """Groups with more than ``limit`` rows at several positions: their first
    position and the width of ranges with about ``rows_per_chunk`` rows."""
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(split_on).alias("_lo"), F.max(split_on).alias("_hi")
    )
    span = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    width = F.greatest(F.lit(1), F.ceil(span * F.lit(float(rows_per_chunk)) / F.col("_n"))).cast("long")
    return stats.where((F.col("_n") > limit) & (F.col("_hi") > F.col("_lo"))).select(*keys, "_lo", width.alias("_width"))


def chunk_cuts(
    df: DataFrame,
    by: list[str],
    split_on: str,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> list[tuple[list[str], DataFrame]]:
    """How to cut the heavy groups of ``df``: tables of ranges with the columns
    they are joined on, to be applied in turn.  Empty when no group is heavy."""
    found: list[tuple[list[str], DataFrame]] = []
    rest, keys, limit = df, by, rows_per_chunk
    while True:
        cuts = _oversized(rest, keys, split_on, rows_per_chunk, limit).checkpoint()
        n = cuts.count()
        if n == 0:
            return found
        found.append((keys, F.broadcast(cuts) if n <= broadcast_limit else cuts))
        rest = in_chunks(df, split_on, found).where(F.col("_chunk").isNotNull())
        keys, limit = [*by, "_chunk"], 2 * rows_per_chunk


def in_chunks(df: DataFrame, split_on: str, cuts: list[tuple[list[str], DataFrame]]) -> DataFrame:
    """Add ``_chunk``: the start of a row's range in heavy groups, null elsewhere."""
    df = df.withColumn("_chunk", F.lit(None).cast("long"))
    for keys, table in cuts:
        df = _cut(df, keys, split_on, table)
    return df


def _spread(df: DataFrame, columns: list[str], rows: int, rows_per_chunk: int) -> DataFrame:
    """``df`` partitioned by ``columns``, in tasks of about ``rows_per_chunk`` rows at most.

    Small inputs leave the number of tasks to adaptive execution, which goes by their
    compressed size; a scan holds its rows uncompressed and more than once."""
    if rows <= rows_per_chunk:
        return df.repartition(*columns)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // rows_per_chunk)), *columns)


def ordered_scan(
    df: DataFrame,
    by: list[str],
    order: list[str | Column],
    measures: list[Running],
    split_on: str,
    distinct: bool = False,
    carry_from: DataFrame | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Running sums, maxima and minima per group ``by`` in ``order``.

    ``split_on`` must be the leading ordering column (numeric).  With
    ``distinct`` identical rows (redelivered copies) are dropped inside the
    same shuffle.  ``carry_from`` may hold just the rows that contribute to
    the measures (the others would add nothing); the chunk totals are then
    computed from it instead of from ``df``.  Rows whose ``by`` columns are
    null are kept and scanned as one unsplit group.

    When no group is heavy the plan is one hash shuffle on ``by`` followed by a
    window; otherwise heavy groups are split as described in the module
    docstring.
    """
    groups = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    size, largest = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
    cuts = chunk_cuts(df, by, split_on, rows_per_chunk, broadcast_limit) if largest > rows_per_chunk else []

    if not cuts:
        rows = _spread(df, by, size, rows_per_chunk)
        if distinct:
            rows = rows.distinct()
        window = Window.partitionBy(*by).orderBy(*order)
        for m in measures:
            frame = window.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
            rows = rows.withColumn(m.name, _agg(m.kind, F.col(m.column)).over(frame))
        return rows

    parts = [*by, "_chunk"]
    chunked = _spread(in_chunks(df, split_on, cuts), parts, size, rows_per_chunk)
    if distinct:
        chunked = chunked.distinct()
    split = chunked.where(F.col("_chunk").isNotNull())
    if carry_from is None:
        source = split
    else:
        source = in_chunks(carry_from, split_on, cuts).where(F.col("_chunk").isNotNull())
        if distinct:
            source = source.distinct()

    # Totals per chunk (one small row per group and chunk), and one marker row
    # per chunk, so chunks without contributing rows still get the carry of the
    # chunks before them.
    # Computed from the same shuffled rows as the scan below, so adaptive
    # execution reuses that shuffle instead of moving the rows twice.
    totals = source.groupBy(*parts).agg(
        *[_agg(m.kind, F.col(m.column)).alias(f"_chunk_{m.name}") for m in measures]
    ).withColumn("_is_id", F.lit(False))
    ids = split.select(*parts).distinct().select(
        *parts,
        *[F.lit(None).cast(totals.schema[f"_chunk_{m.name}"].dataType).alias(f"_chunk_{m.name}") for m in measures],
        F.lit(True).alias("_is_id"),
    )
    before = Window.partitionBy(*by).orderBy("_chunk").rangeBetween(Window.unboundedPreceding, -1)
    carry = (
        totals.unionByName(ids)
        .select(
            *parts,
            "_is_id",
            *[_agg(m.kind, F.col(f"_chunk_{m.name}")).over(before).alias(f"_carry_{m.name}") for m in measures],
        )
        .where(F.col("_is_id"))
        .drop("_is_id")
    )
    scanned = chunked.join(carry, on=parts, how="left")

    inside = Window.partitionBy(*parts).orderBy(*order)
    for m in measures:
        frame = inside.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
        local = _agg(m.kind, F.col(m.column)).over(frame)
        scanned = scanned.withColumn(m.name, _combine(m.kind, F.col(f"_carry_{m.name}"), local))
    return scanned.drop("_chunk", *[f"_carry_{m.name}" for m in measures])
