"""Tables that a continuous job builds up from its micro-batches.

Structured Streaming keeps the state of its own operators.  Jobs that need the
history itself, to correct earlier output or to look events up, store it here: as
Parquet folders, one or more per micro-batch, that ordinary DataFrame operations
read.  Nothing is kept per key in Python, and a key's rows spread over tasks.

After each micro-batch one commit row names the folders that make up every table.
Folders are never changed once written, so readers see a table as of one commit,
and whatever a failed micro-batch wrote is simply not named.  A replayed
micro-batch starts from the commit of the one before it.

Small folders are merged as they add up: ``merge_after`` folders of one size class
become one of the next, so a table of n micro-batches has about log n folders and
each row is rewritten about log n times.  Folders that are no longer named stay
for readers of older commits; leave their removal to the storage's expiry rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyflow.streaming.runner import start_batches

COMMIT_SCHEMA = (
    "batch_id bigint, sequence bigint, tables map<string,array<struct<folder:string,level:int>>>, numbers map<string,bigint>"
)
Combine = Callable[[DataFrame], DataFrame]
#: The number that a bounded run before the first micro-batch commits under.
FIRST_RUN = -1


class Ledger:
    """The tables of one continuous job under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 8):
        self.spark, self.root, self.merge_after = spark, root.rstrip("/"), merge_after
        self.tables: dict[str, list[tuple[str, int]]] = {}
        #: Totals that the job carries along, such as the latest time seen.
        self.numbers: dict[str, int] = {}
        self.batch_id, self.sequence, self._committed = FIRST_RUN, 0, False
        self.resume()

    def resume(self, batch_id: int | None = None) -> None:
        """Continue from the last commit, or from the one of ``batch_id``."""
        self.tables, self.numbers, self._committed = {}, {}, True
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self.sequence = commits.agg(F.max("sequence")).first()[0] or 0
        if batch_id is not None:
            commits = commits.where(F.col("batch_id") == batch_id)
        last = commits.orderBy(F.desc("sequence")).first()
        if last is not None:
            self.batch_id, self.numbers = last["batch_id"], dict(last["numbers"])
            self.tables = {name: [tuple(f) for f in folders] for name, folders in last["tables"].items()}

    def begin(self, batch_id: int) -> None:
        """Start micro-batch ``batch_id`` from the state after the one before it."""
        if not self._committed or self.batch_id != batch_id - 1:
            self.resume(batch_id - 1)
            if batch_id and self.batch_id != batch_id - 1:
                raise ValueError(f"{self.root} has no commit of micro-batch {batch_id - 1}")
        self.batch_id, self._committed = batch_id, False

    def commit(self) -> None:
        """Make the tables as they are now the ones that readers see."""
        self.sequence += 1
        row = (self.batch_id, self.sequence, self.tables, self.numbers)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._committed = True

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Store rows for the rest of this micro-batch."""
        return self._stored(name, rows)[1]

    def _stored(self, name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        folder = f"{self.root}/{name}/{self.batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder, self.spark.read.schema(rows.schema).parquet(folder)

    def add(self, name: str, rows: DataFrame, combine: Combine = lambda rows: rows) -> DataFrame:
        """Append rows to a table; returns them as stored.

        ``combine`` reduces rows that are merged, say to the latest of each key.  It
        has to give the same in the end whichever rows are combined first."""
        folder, stored = self._stored(name, rows)
        folders, level = [*self.tables.get(name, []), (folder, 0)], 0
        while len(same := [f for f in folders if f[1] == level]) >= self.merge_after:
            merged = combine(self.spark.read.schema(rows.schema).parquet(*(f for f, _ in same)))
            folders = [f for f in folders if f[1] != level] + [(self._stored(name, merged)[0], level + 1)]
            level += 1
        self.tables[name] = folders
        return stored

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table; they may come from the table itself."""
        level = max((level for _, level in self.tables.get(name, [])), default=0)
        folder, stored = self._stored(name, rows)
        self.tables[name] = [(folder, level)]
        return stored

    def folders(self, name: str) -> list[str]:
        """The folders that make up a table as of now."""
        return [folder for folder, _ in self.tables.get(name, [])]

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """A table as of now; empty if nothing was ever added.

        The limit tells the optimizer so, which then leaves out joins with such a table."""
        folders = self.folders(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema).limit(0)


def start_steps(
    stream: DataFrame,
    ledger: Ledger,
    step: Callable[[Ledger, DataFrame], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
    interval: str = "30 seconds",
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Run ``step(ledger, rows)`` for every micro-batch of ``stream`` and commit it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ledger.begin(batch_id)
        # Read back, the rows are an ordinary table, planned with all that is adaptive.
        step(ledger, ledger.keep("incoming", batch))
        ledger.commit()
        if after_batch is not None:
            after_batch()

    return start_batches(stream, run, checkpoint, name, available_now=available_now, interval=interval)


def run_first(ledger: Ledger, rows: DataFrame, step: Callable[[Ledger, DataFrame], None]) -> None:
    """Run ``step`` over bounded ``rows`` that come before the stream.

    The stream's first micro-batch then goes on from its tables.  Does nothing if the
    ledger has a commit already.  ``rows`` may be read more than once and should come
    from files; unlike a micro-batch they are not copied first."""
    if ledger.sequence == 0:
        step(ledger, rows)
        ledger.commit()


SEEN_SCHEMA = "topic string, partition int, block bigint, offsets bigint"


def _merge_seen(seen: DataFrame) -> DataFrame:
    return seen.groupBy("topic", "partition", "block").agg(F.bit_or("offsets").alias("offsets"))


def first_deliveries(ledger: Ledger, rows: DataFrame) -> DataFrame:
    """``rows`` (with topic, partition and offset) without redelivered copies, also
    of records from earlier micro-batches.

    What was seen is kept as the bits of one integer for each block of 64 offsets.
    Full blocks are all alike and take almost no space, so the memory grows with the
    gaps in the offsets more than with the records, and nothing is forgotten.  Rows move
    once, to their block, where copies among them and earlier records are both found."""
    block, bit = F.shiftright("offset", 6), F.expr("shiftleft(1L, cast(offset & 63 as int))")
    placed = rows.withColumn("_block", block).repartition("topic", "partition", "_block").distinct()
    seen = _merge_seen(ledger.read("seen", SEEN_SCHEMA)).withColumnsRenamed({"topic": "_topic", "partition": "_partition"})
    same = [F.col("topic") == F.col("_topic"), F.col("partition") == F.col("_partition"), F.col("_block") == F.col("block")]
    known = F.col("offsets").bitwiseAND(bit) != 0
    fresh = ledger.keep("fresh", placed.join(seen, [*same, known], "left_anti").drop("_block"))
    marks = fresh.select("topic", "partition", block.alias("block"), bit.alias("offsets"))
    ledger.add("seen", _merge_seen(marks), _merge_seen)
    return fresh
