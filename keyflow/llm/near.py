"""Near duplicates by weighted MinHash over five-word shingles.

Similarity is the weighted Jaccard index of two texts' shingle counts.  A
signature comes from Poisson processes, one for each shingle and range of
counts (1, 2, 3-4, 5-8, ...): a text sees the points of a range up to its own
count, and each register keeps its earliest point.  Two texts agree in a
register with exactly the probability of their similarity, and points that come
too late for any register are never generated.

Documents with the same words are first reduced to one.  Documents that agree
in a band of registers form a bucket and are compared, by their true shingle
counts, with two of its documents: the most central one, which agrees with the
most others over all bands, and one chosen by a hash.  That joins nearly all of
a family into one group for less than 2 n comparisons in a bucket of n.

What remains are buckets whose documents lie in different groups.  There all
documents are compared by their true shingle counts, many at a time as products of
matrices, and of the similar pairs only those come out that join two groups.  So
the rows grow with the documents, however many pairs there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm import hashfilter
from keyflow.llm.common import HASHES, fresh, mix, small_batches, stored, window_hashes
from keyflow.llm.components import connected

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 4 registers miss a pair at similarity 0.8 three times in 100,000.
BANDS, ROWS = 20, 4
#: Shingles of the documents that are compared with as many others in one step, and
#: what each document counts on top of its own.
CHUNK, PER_DOCUMENT = 1 << 17, 128
SKETCH = "struct<words:binary,bands:array<bigint>>"
#: Shingles that are handled in one numpy step.
BLOCK = 150_000


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's shingles; a text of fewer words is one shingle."""
    hashes = HASHES.of((text or "").encode().split())
    return window_hashes(hashes, min(SHINGLE_WORDS, max(len(hashes), 1)))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(bags: list[np.ndarray], registers: int) -> np.ndarray:
    """One row of ``registers`` arrival times for each bag of shingle hashes.

    Bags must not be empty."""
    out = np.full((len(bags), registers), np.inf)
    found = [np.unique(b, return_counts=True) for b in bags]
    doc = np.repeat(np.arange(len(bags)), [len(x) for x, _ in found])
    item, count = np.concatenate([x for x, _ in found]), np.concatenate([n for _, n in found])
    limit = (np.log(registers) + 4) / np.array([len(b) for b in bags], float)
    # Ranges of counts: (0, 1], (1, 2], (2, 4], (4, 8], ...
    parts, low, size = [], 0, 1
    while len(doc):
        parts.append((doc, mix(item + np.uint64(size + low)), count, np.full(len(doc), low), np.full(len(doc), size)))
        low, size = low + size, max(1, low + size)
        more = count > low
        doc, item, count = doc[more], item[more], count[more]
    process = [np.concatenate(c) for c in zip(*parts)]
    waiting = np.ones(len(bags), bool)
    while waiting.any():
        doc, seed, count, low, size = (c[waiting[process[0]]] for c in process)
        time, draw = np.zeros(len(doc)), seed
        while len(doc):
            draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(draw)) / (registers * size)
            early = time <= limit[doc]
            doc, count, low, size, time, draw = (c[early] for c in (doc, count, low, size, time, draw))
            seen = (size == 1) | (low + size * _uniform(mix(draw ^ np.uint64(0xA5A5))) <= count)
            register = (mix(draw ^ np.uint64(0x5A5A)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(out, (doc[seen], register[seen]), time[seen])
        # Registers that saw no point by the limit: wait twice as long.
        waiting = np.isinf(out).any(1)
        limit[waiting] *= 2
    return out


def band_hashes(times: np.ndarray, bands: int, rows: int) -> np.ndarray:
    bits = times.view(np.uint64).reshape(len(times), bands, rows)
    out = np.zeros((len(times), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        out = mix(out * np.uint64(31) + bits[:, :, i])
    return out.view(np.int64)


def _sketch() -> Column:
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        import hashlib

        digests, bands, bags, held = [], [], [], 0
        for text in texts:
            text = text.as_py() or ""
            digests.append(hashlib.blake2b(b" ".join(text.encode().split()), digest_size=16).digest())
            bags.append(shingles(text))
            held += len(bags[-1])
            if held > BLOCK:
                bands += bands_of(bags)
                bags, held = [], 0
        bands += bands_of(bags)
        return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["words", "bands"])

    return sketch.asNondeterministic()


def bands_of(bags: list[np.ndarray]) -> list[np.ndarray]:
    """Band hashes of each bag; an empty text has none."""
    full = [b for b in bags if len(b)]
    found = iter(band_hashes(signatures(full, BANDS * ROWS), BANDS, ROWS) if full else ())
    return [next(found) if len(b) else np.empty(0, np.int64) for b in bags]


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard index of two bags of hashes."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / max(len(a) + len(b) - both, 1)


def _similar() -> Column:
    @F.arrow_udf("double")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        last, bag, out = None, None, []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            if x != last or bag is None:
                last, bag = x, shingles(x)
            out.append(overlap(bag, shingles(y)))
        return pa.array(out, pa.float64())

    return similar.asNondeterministic()


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket's two centres with its other documents."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    mass = members.join(sizes, "bucket").groupBy("doc").agg(F.sum("n").alias("mass"))
    rank = F.struct("mass", F.xxhash64("doc").alias("tie"), "doc")
    chance = F.struct(F.xxhash64("doc", "bucket").alias("tie"), "doc")
    chosen = members.join(mass, "doc").groupBy("bucket").agg(F.array(F.max(rank)["doc"], F.max(chance)["doc"]).alias("centers"))
    met = members.join(chosen, "bucket").select("doc", F.explode("centers").alias("center")).where("doc != center")
    return met.select(F.col("center").alias("a"), F.col("doc").alias("b")).distinct()


def _items() -> Column:
    @F.arrow_udf("binary")
    def items(texts: pa.Array) -> pa.Array:
        return pa.array([numbered(shingles(text.as_py())).tobytes() for text in texts], pa.binary())

    return items.asNondeterministic()


def numbered(bag: np.ndarray) -> np.ndarray:
    """A set that stands for a bag: the second, third, ... of equal hashes get their own."""
    bag = np.sort(bag)
    starts = np.flatnonzero(np.r_[True, bag[1:] != bag[:-1]]) if len(bag) else np.empty(0, int)
    repeat = np.arange(len(bag)) - np.repeat(starts, np.diff(np.r_[starts, len(bag)]))
    return np.where(repeat == 0, bag, mix(bag + mix(repeat.astype(np.uint64))))


def common_items(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each set on the left shares with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.searchsorted(shared, items)
        held = at < len(shared)
        held[held] = shared[at[held]] == items[held]
        order = np.argsort(at[held], kind="stable")
        sides.append((len(sets), at[held][order], owner[held][order]))
    out, step = np.zeros((len(left), len(right)), np.float32), 4096
    for first in range(0, len(shared), step):
        tables = []
        for n, at, owner in sides:
            part = slice(*np.searchsorted(at, [first, first + step]))
            tables.append(np.zeros((n, min(step, len(shared) - first)), np.float32))
            tables[-1][owner[part], at[part] - first] = 1
        out += tables[0] @ tables[1].T
    return out


def joining_pairs(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Those of the ``similar`` pairs that are needed to connect the groups on the
    ``left`` with those on the ``right``."""
    _, groups = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, out = groups[: len(left)], groups[len(left) :], []
    for i in np.flatnonzero(similar.any(1)):
        others = np.flatnonzero(similar[i] & (right != left[i]))
        found, first = np.unique(right[others], return_index=True)
        out += [(i, j) for j in others[first]]
        groups[np.isin(groups, found)] = left[i]
    return out


def _joining(similarity: float) -> Column:
    @F.arrow_udf("array<struct<i:int,j:int>>")
    def joining(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for pair in zip(left, right):
            sets, groups = zip(*(([np.frombuffer(x, np.uint64) for x in side.values.field("items").to_pylist()], side.values.field("group").to_numpy()) for side in pair))
            both = common_items(*sets)
            a, b = (np.array([len(x) for x in side], np.float32) for side in sets)
            similar = both >= similarity * np.maximum(a[:, None] + b[None, :] - both, 1).astype(float)
            out.append([{"i": i, "j": j} for i, j in joining_pairs(similar, *groups)])
        return pa.array(out, pa.list_(pa.struct([("i", pa.int32()), ("j", pa.int32())])))

    return joining.asNondeterministic()


def links_between_groups(members: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect the groups of a bucket wherever two of its documents
    are similar.

    The documents outside a bucket's largest group meet all others.  They are packed
    in chunks, so that the work of a large bucket spreads over many tasks."""
    placed = members.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("bucket", "doc", F.coalesce("group", "doc").alias("group"))
    parts = placed.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("home"), F.sum("n").alias("n"))
    # The centres have met all others, which leaves nothing in a bucket of two.
    mixed = mixed.where("n > 2 and home.n < n").select("bucket", F.col("home.group").alias("home"))
    placed = stored(placed.join(mixed, "bucket").select("bucket", "doc", "group", (F.col("group") == F.col("home")).alias("inside")), "open_buckets")
    items = stored(texts_of(placed, texts).select("doc", _items()("text").alias("items")), "items")

    weight = F.length("items") / 8 + PER_DOCUMENT
    sizes = placed.join(items.select("doc", weight.alias("weight")), "doc").groupBy("bucket")
    chunks = lambda inside: F.ceil(F.sum(F.when(F.col("inside") == inside, F.col("weight")).otherwise(0)) / CHUNK).cast("int")
    sizes = sizes.agg(chunks(True).alias("n_inside"), chunks(False).alias("n_outside"), (F.sum("weight") <= CHUNK).alias("whole"))
    sizes = stored(sizes, "bucket_sizes")
    spread = F.xxhash64("doc")
    chunk = F.when(F.col("whole"), 0).when(F.col("inside"), -1 - F.pmod(spread, "n_inside")).otherwise(F.pmod(spread, "n_outside")).cast("int")
    packed = placed.join(sizes, "bucket").withColumn("chunk", chunk).join(items, "doc")
    packed = packed.groupBy("bucket", "chunk", "whole").agg(F.collect_list(F.struct("doc", F.xxhash64("group").alias("group"), "items")).alias("docs"))
    packed = stored(packed, "chunks")

    met = sizes.where("not whole").withColumn("chunk", F.explode(F.expr("sequence(0, n_outside - 1)")))
    others = F.expr("if(n_inside = 0, sequence(chunk, n_outside - 1), concat(sequence(chunk, n_outside - 1), sequence(-n_inside, -1)))")
    met = met.select("bucket", "chunk", F.explode(others).alias("other"))
    met = met.join(packed.where("not whole").select("bucket", "chunk", F.col("docs").alias("left")), ["bucket", "chunk"])
    met = met.join(packed.select("bucket", F.col("chunk").alias("other"), F.col("docs").alias("right")), ["bucket", "other"])
    met = met.select("left", "right").union(packed.where("whole").select("docs", "docs"))
    plain = lambda side: F.transform(side, lambda d: F.struct(d["group"].alias("group"), d["items"].alias("items")))
    met = met.select(F.col("left.doc").alias("left"), F.col("right.doc").alias("right"), _joining(similarity)(plain("left"), plain("right")).alias("found"))
    return met.select("left", "right", F.explode("found").alias("p")).select(F.col("left")[F.col("p.i")].alias("a"), F.col("right")[F.col("p.j")].alias("b"))


def texts_of(compared: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc, text) for the column doc of ``compared``."""
    compared = compared.select("doc").distinct()
    # Few texts are compared, so most stay where they are read.
    texts = texts.where(hashfilter.may_hold(compared.select(F.xxhash64("doc").alias("hash")), "hash")(F.xxhash64("doc")))
    return texts.join(compared.hint("merge"), "doc").dropDuplicates(["doc"])


def similar_links(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts (doc, text) are similar."""
    sides = pairs.join(texts.withColumnsRenamed({"doc": "b", "text": "right"}), "b")
    sides = sides.join(texts.withColumnsRenamed({"doc": "a", "text": "left"}), "a")
    return sides.select("a", "b", _similar()("left", "right").alias("similarity")).where(F.col("similarity") >= similarity).select("a", "b")


def similar_groups(texts: DataFrame, members: DataFrame) -> DataFrame:
    """node and group of the documents that similarity connects.

    ``texts`` has doc and text; ``members`` has bucket and doc, with two or more
    documents in each bucket."""
    pairs = stored(central_pairs(members), "pairs")
    compared = stored(texts_of(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")), texts), "compared_texts")
    groups = connected(similar_links(pairs, compared))
    links = stored(links_between_groups(members, texts, groups), "links")
    return groups if links.isEmpty() else connected(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(links))


def near_groups(docs: DataFrame) -> DataFrame:
    """doc_id, group_id and group_size for every row of ``docs``.

    ``group_id`` is the smallest id of the documents connected by similarity.
    Texts with the same words are alike, also when they have none (null or
    empty).  Rows without an id belong to the group of their text, or to no
    group (null) when only such rows hold it."""
    small_batches(docs)
    sketched = stored(docs.select("doc_id", _sketch()(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    classes = sketched.groupBy("words").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")).where("doc is not null")
    classes = stored(classes, "classes")
    banded = classes.select("doc", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "buckets").select("bucket", "doc")
    texts = docs.select(F.col("doc_id").alias("doc"), "text").where("doc is not null")
    groups = similar_groups(texts, members)
    classes = classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("words", F.coalesce("group", "doc").alias("group_id"))
    placed = sketched.select("doc_id", "words").join(classes, "words", "left").select("doc_id", "group_id")
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return placed.join(sizes, "group_id", "left").select("doc_id", "group_id", "group_size")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each group stays.

    Rows must have different ids; rows without an id stay."""
    drop = stored(near_groups(docs).where("doc_id != group_id").select("doc_id", F.xxhash64("doc_id").alias("hash")), "dropped")
    flag = fresh("flag")
    rows = docs.withColumn(flag, hashfilter.may_hold(drop, "hash")(F.xxhash64("doc_id")))
    kept = rows.where(flag).join(drop.hint("merge"), "doc_id", "left_anti")
    return kept.select(*docs.columns).union(rows.where(~F.col(flag)).select(*docs.columns))
