"""Exact duplicates through an extendible-hash index on shared files.

A text's key is its 64-bit hash.  The index maps key ranges to buckets through
a directory: wherever a range holds more keys than a bucket may, the directory
doubles there and the bucket splits in two.  Each bucket is written by one
owner task.  An entry is a key with the chain of different texts that share
it; texts are grouped by their bytes, so a hash collision makes a longer chain
and never joins two texts.

Only DataFrame operations are used.  Equal texts are combined before the
shuffle, so a text that a third of all rows share costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import fresh, stored

#: Keys that a bucket holds before it splits, and the most often it may split.
#: The directory then has at most 2**MAX_DEPTH rows and is safe to broadcast.
BUCKET_KEYS = 4096
MAX_DEPTH = 14


def _cell(key: str):
    """The first MAX_DEPTH bits of a key."""
    return F.shiftrightunsigned(F.col(key), 64 - MAX_DEPTH)


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """cell -> bucket for every cell that holds keys.

    A bucket is named by its depth and the bits that its keys start with; it is
    the shortest such prefix with at most ``bucket_keys`` keys."""
    cells = keys.groupBy(_cell("key").alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)")
    sized = levels.withColumn("prefix", prefix).withColumn("held", F.sum("n").over(Window.partitionBy("depth", "prefix")))
    fits = (F.col("held") <= bucket_keys) | (F.col("depth") == MAX_DEPTH)
    found = sized.where(fits).groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("b"))
    return found.select("cell", F.concat_ws("/", "b.depth", "b.prefix").alias("bucket"))


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(directory, index) of all texts, both on shared files.

    An index row is bucket, key and chain, an array of (text_sha256, keep_id,
    group_size) with one entry for each different text."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.xxhash64(body).alias("key"), body.alias("text"), F.col(doc_id).alias("doc_id"))
    texts = rows.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(texts.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text_groups")
    buckets = stored(directory(groups), "directory")
    entry = F.struct("text_sha256", "keep_id", "group_size")
    owned = groups.withColumn("cell", _cell("key")).join(F.broadcast(buckets), "cell").repartition("bucket")
    index = owned.groupBy("bucket", "key").agg(F.collect_list(entry).alias("chain"))
    return buckets, stored(index.sortWithinPartitions("bucket", "key"), "index")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", out: str = "copies") -> DataFrame:
    """``docs`` with a struct ``out``: keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id is kept.  A null text equals an
    empty one.  Of rows repeated with the same id and text one is kept.  Rows
    without an id rank last.  A column named ``out`` is replaced; all other
    columns pass through."""
    docs = docs.drop(out)
    buckets, index = build_index(docs, text, doc_id)
    key, sha, cell, copy, bucket = (fresh(x) for x in ("key", "sha", "cell", "copy", "bucket"))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumns({key: F.xxhash64(body), sha: F.sha2(body, 256)}).withColumn(cell, _cell(key))
    rows = rows.withColumn(copy, F.row_number().over(Window.partitionBy(doc_id, sha, key).orderBy(key)))
    rows = rows.join(F.broadcast(buckets.withColumnsRenamed({"cell": cell, "bucket": bucket})), cell)
    entries = index.select(F.col("bucket").alias(bucket), F.col("key").alias(key), F.col("chain").alias("_chain"))
    met = F.element_at(F.filter("_chain", lambda e: e["text_sha256"] == F.col(sha)), 1)
    kept = F.col(doc_id).eqNullSafe(F.col("_met.keep_id")) & (F.col(copy) == 1)
    return (
        rows.join(entries, [bucket, key])
        .withColumn("_met", met)
        .select(
            *docs.columns,
            F.struct("_met.keep_id", "_met.group_size", kept.alias("kept"), F.col(sha).alias("text_sha256")).alias(out),
        )
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays."""
    return mark_copies(docs.select("doc_id", "text")).select("doc_id", "copies.*")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Rows to drop are found without carrying texts along; the texts then move
    once, to meet them."""
    marked = mark_copies(docs.select("doc_id", "text"))
    own, sha, copy = fresh("id"), fresh("sha"), fresh("copy")
    identity = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    drop = marked.where(~F.col("doc_id").eqNullSafe(F.col("copies.keep_id")))
    drop = drop.select(identity.alias(own), F.col("copies.text_sha256").alias(sha))
    rows = docs.withColumns({own: identity, sha: F.sha2(F.coalesce("text", F.lit("")), 256)})
    rows = rows.join(drop.hint("merge"), [own, sha], "left_anti")
    first = F.row_number().over(Window.partitionBy(own, sha).orderBy(own))
    return rows.withColumn(copy, first).where(F.col(copy) == 1).select(*docs.columns)
