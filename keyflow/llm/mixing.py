"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as
its target needs.  A document's virtual finish time is the number of its source's
words up to its end, divided by the source's target, so all queues reach time 1
with their targets met.  The mix takes documents in order of finish time until the
total budget is spent; of the one that crosses the budget it takes the first words.

Running totals come from rows sorted into ranges: totals of the ranges are small
and are summed first, so a source with a third of all rows spreads over many
tasks.  Everything is DataFrame functions; texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import stored

#: Weights of the sources in order of their names, starting again after the last.
WEIGHTS = (5, 2, 1)
#: Most times that a document may be taken.
REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, measure: str, order: list[str | Column], within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``before``, the sum of ``measure`` over earlier rows with the same ``within``.

    ``order`` starts with the columns ``within``, which hold no nulls.  Rows that are
    equal in it must be alike.  The result is stored."""
    sorted_rows = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranged = stored(sorted_rows, "ranges")
    parts = ranged.groupBy("range", *within).agg(F.sum(measure).alias("start"))
    earlier = Window.partitionBy(*within).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("start").over(earlier), F.lit(0)))
    inside = Window.partitionBy("range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(measure).over(inside), F.lit(0))
    found = ranged.withColumn("before", own).join(starts, ["range", *within])
    return stored(found.select(*rows.columns, (F.col("start") + F.col("before")).alias("before")), "running_totals")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Number the ``sources`` (source, source_size) as ``queue`` and add each ``target``.

    Sources share the sum of all sizes by weight.  A target stops at ``repeats``
    times its source's size, and the others share the excess by weight, until none
    is above: each target is then its weight times one common level, or its limit."""
    numbered = running_total(sources.withColumn("one", F.lit(1)), "one", [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    rated = numbered.select("source", "source_size", F.col("before").alias("queue"), weight.alias("weight"))
    limit, level = F.col("source_size") * repeats, 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        sums = rated.agg(
            F.sum("source_size").alias("budget"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)).alias("spent"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        higher = (sums["budget"] - sums["spent"]) / sums["open"] if sums["open"] else level
        if higher <= level:
            return rated.select("source", "source_size", "queue", F.least(F.col("weight") * F.lit(level), limit.cast("double")).alias("target"))
        level = higher


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """How much of every document the mix takes.

    One row per row of ``docs``: doc_id, size (words; none in a null text),
    source_size and target of its source, and ``taken``, the words that the mix
    takes, counted again for each repeat.  A null source is a source of its own,
    the last one.  The shuffled order depends on ids and ``seed`` only, so reruns
    agree; rows with the same source, id and size are alike and may change places."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    targets = targets.withColumnRenamed("source", "name")
    queued = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    queued = running_total(queued, "size", ["queue", shuffled, "doc_id", "size"], ("queue",))

    def place(turn: Column) -> Column:
        """Finish time of a document the ``turn``-th time, and its queue to settle ties."""
        end = F.col("source_size") * turn + F.col("before") + F.col("size")
        return F.struct(F.try_divide(end, "target").alias("finish"), "queue")

    turns = queued.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    line = running_total(turns.select(place(F.col("turn")).alias("place"), "size"), "size", ["place"])
    budget = F.lit(sized.agg(F.sum("size")).first()[0] or 0)
    cut = line.where(F.col("before") + F.col("size") > budget).agg(F.min(F.struct("place", "before"))).first()[0]
    if cut is None:  # No document has a word.
        taken = F.lit(0)
    else:
        last = F.struct(F.lit(cut["place"]["finish"]).alias("finish"), F.lit(cut["place"]["queue"]).alias("queue"))
        part = lambda turn: F.when(place(turn) < last, F.col("size")).when(place(turn) == last, budget - cut["before"]).otherwise(0)
        taken = sum((part(F.lit(turn)) for turn in range(repeats)), F.lit(0))
    taken = F.when(F.col("size") > 0, taken).otherwise(0).cast("bigint")
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
