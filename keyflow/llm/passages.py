"""Removing passages that occur more than once.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another.  The result is exact for every
position, yet only a small part of the positions leaves the machine that reads
them:

1. Every window of ``length`` bytes has an anchor, the position among its first
   SPREAD with the lowest hash.  Equal windows have equal anchors, and
   neighbouring windows mostly share theirs and form a run.  Windows can only
   repeat if the string that follows their anchor does.
2. A run whose whole text occurs twice repeats in full.  This settles the inside
   of long passages.
3. At the ends of passages single windows are compared.

Strings are compared by 64-bit polynomial hashes, which numpy computes for all
positions of a text at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm import hashfilter
from keyflow.llm.common import fresh, mix, small_batches, stored, temporary

LENGTH = 400
SPREAD = 64
#: Windows of a text that are handled in one numpy step.  Arrays of this size stay in
#: the processor's cache.
BLOCK = 1 << 16
#: Short texts are joined until they have so many bytes, as each numpy step has a price.
TOGETHER = 1 << 15
#: Above the size of any span that one run can give.
SPAN = 1 << 20
RUN = "struct<first:bigint,last:bigint,piece:bigint,context:bigint>"
REMOVED = "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>"

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        factors = np.full(max(n, 2 * len(_POWERS[base])), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors)
    return _POWERS[base][:n]


class Text:
    """Hashes of any part of a byte string, in constant time each."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * _powers(_BASE, len(raw)), out=self.sums[1:])
        self.inverse = _powers(pow(_BASE, -1, 2**64), len(raw) + 1)

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values, from those of half as many."""
    n, reach = len(values) - size + 1, 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[size - reach : size - reach + n])


def blocks(data: bytes, length: int):
    """(offset, part) of a text so that each window lies in exactly one part."""
    for start in range(0, len(data) - length + 1, BLOCK):
        yield start, data[start : start + BLOCK + length - 1]


class Runs:
    """The runs of some parts of texts, hashed as one byte string.

    ``parts`` are (row, offset in the text, bytes).  For each run there are its
    ``row``, its ``first`` and ``last`` window in the joined bytes, ``shift`` from
    there to places in its text, and two hashes.  The ``piece`` is the string after
    the anchor that all windows of any run with this anchor contain; the ``context``
    covers all windows of the run."""

    def __init__(self, parts: list[tuple[int, int, bytes]], length: int):
        rows, offsets, texts = zip(*parts)
        data, sizes = b"".join(texts), np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        self.length, self.text = length, Text(data)
        places = len(data) - length + SPREAD
        grams = np.ndarray(places, "<u8", data, strides=(1,))
        order = (grams * np.uint64(_BASE) & np.uint64(0xFFFFFFFF00000000)) | np.arange(places, dtype=np.uint64)
        anchor = (window_minima(order, SPREAD) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Windows that reach into the next part belong to no run.
        ends = starts + sizes - length + 1
        cuts = np.sort(np.concatenate([starts, ends, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1]))
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
        part = np.searchsorted(starts, cuts[:-1], "right") - 1
        inside = cuts[:-1] < ends[part]
        part, self.first, self.last = part[inside], cuts[:-1][inside], cuts[1:][inside] - 1
        self.row, self.shift = np.array(rows)[part], (np.array(offsets) - starts)[part]
        anchor = anchor[self.first]
        shape = mix((anchor - self.first).astype(np.uint64) * np.uint64(SPREAD + 1) + (self.last - self.first).astype(np.uint64))
        self.piece = self.text.part(anchor, anchor + length - SPREAD + 1).view(np.int64)
        self.context = mix(self.text.part(self.first, self.last + length) + shape).view(np.int64)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, hash and place in its text of every window of the runs ``which``."""
        sizes = (self.last - self.first + 1)[which]
        starts = np.repeat(self.first[which] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        hashes = self.text.part(starts, starts + self.length).view(np.int64)
        return np.repeat(self.row[which], sizes), hashes, starts + np.repeat(self.shift[which], sizes)


def all_runs(texts: pa.Array, length: int) -> Iterator[Runs]:
    """The runs of all texts, in order, many short texts at a time."""
    parts, size = [], 0
    for row, text in enumerate(texts.to_pylist()):
        for offset, part in blocks((text or "").encode(), length):
            parts.append((row, offset, part))
            size += len(part)
            if size >= TOGETHER:
                yield Runs(parts, length)
                parts, size = [], 0
    if parts:
        yield Runs(parts, length)


def _lists(texts: int, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.ListArray:
    """A list for each text, from (row, values...) in the order of rows: of structs
    with ``names``, or of plain values if there are none."""
    row, *columns = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * (1 + max(1, len(names)))
    ends = np.searchsorted(row, np.arange(texts + 1))
    columns = [pa.array(c, pa.int64()) for c in columns]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names) if names else columns[0])


def _pieces(length: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def pieces(texts: pa.Array) -> pa.Array:
        return _lists(len(texts), [(r.row, r.piece) for r in all_runs(texts, length)], [])

    return pieces.asNondeterministic()


def _repeating_runs(repeated, length: int) -> Column:
    @F.arrow_udf(f"array<{RUN}>")
    def repeating(texts: pa.Array) -> pa.Array:
        found = []
        for r in all_runs(texts, length):
            keep = repeated.value(r.piece)
            found.append(tuple(x[keep] for x in (r.row, r.first + r.shift, r.last + r.shift, r.piece, r.context)))
        return _lists(len(texts), found, ["first", "last", "piece", "context"])

    return repeating.asNondeterministic()


class Recent:
    """Tells values that were not seen lately, in memory that does not grow."""

    def __init__(self, places: int = 1 << 18):
        # No value belongs where its complement lies, so all places start out free.
        self.held = ~np.arange(places)

    def new(self, values: np.ndarray) -> np.ndarray:
        """Which of ``values`` are new; of equal ones the first."""
        found = np.zeros(len(values), bool)
        found[np.unique(values, return_index=True)[1]] = True
        place = values & (len(self.held) - 1)
        found &= self.held[place] != values
        self.held[place[found]] = values[found]
        return found


def _windows(single, shared, length: int) -> Column:
    """Hash and position of each window in runs that need a closer look.

    Windows of contexts in ``shared`` only serve to be met: a task gives them once,
    or seldom more often, with position -1."""

    @F.arrow_udf("array<struct<window:bigint,at:bigint>>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        given = Recent()
        for texts in batches:
            found = []
            for r in all_runs(texts, length):
                alone = single.value(r.context)
                others = np.flatnonzero(~alone & shared.value(r.context))
                others = others[given.new(r.context[others])]
                which = np.sort(np.concatenate([np.flatnonzero(alone), others]))
                row, hashes, at = r.windows(which)
                met = np.repeat(~alone[which], (r.last - r.first + 1)[which])
                found.append((row, hashes, np.where(met, -1, at)))
            yield _lists(len(texts), found, ["window", "at"])

    return windows.asNondeterministic()


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """key and spans: which bytes of each text to remove.

    A span is its start times SPAN plus its size; they are sorted, and may touch
    or overlap.  ``texts`` has text and key, which differs between rows unless
    their texts are equal too."""
    small_batches(texts)
    with temporary(texts.sparkSession) as kept:
        return stored(_spans(texts, length, kept), "spans")


def _spans(texts: DataFrame, length: int, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    context = texts.sparkSession.sparkContext
    pieces = texts.select(F.explode(_pieces(length)("text")).alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))
    repeated = context.broadcast(hashfilter.build(pieces.where("n > 1"), "piece"))
    found = texts.select("key", F.explode(_repeating_runs(repeated, length)("text")).alias("r")).select("key", "r.*")
    found = kept(found, "repeated_runs")
    contexts = kept(found.groupBy("piece", "context").agg(F.count("*").alias("n")), "contexts")
    groups = contexts.groupBy("piece").agg(F.sum("n").alias("total"), F.min("n").alias("fewest")).where("total > 1 and fewest = 1")
    closer = kept(contexts.join(groups.select("piece"), "piece").select("context", "n"), "closer")
    single = context.broadcast(hashfilter.build(closer.where("n = 1"), "context"))
    shared = context.broadcast(hashfilter.build(closer.where("n > 1"), "context"))
    windows = texts.select("key", F.explode(_windows(single, shared, length)("text")).alias("w")).select("key", "w.*")
    windows = kept(windows, "windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    edges = windows.where("at >= 0").join(twice, "window").select("key", (F.col("at") * SPAN + length).alias("span"))
    whole = found.join(contexts.where("n > 1").select("context"), "context")
    inside = whole.select("key", (F.col("first") * SPAN + F.col("last") - F.col("first") + length).alias("span"))
    return edges.union(inside).groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def whole_words(data: bytes, start: int, end: int) -> int:
    """How many words lie in a part of ``data`` with both their ends."""
    parted = sum(0 < at < len(data) and not data[at - 1 : at].isspace() and not data[at : at + 1].isspace() for at in (start, end))
    return len(data[start:end].split()) - parted


def without_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, words: int = 0) -> tuple[bytes, int]:
    """``data`` without the spans, sorted by start, and how many separate runs they form.

    Runs of fewer than ``words`` words stay, unless they have LENGTH bytes."""
    if not len(starts):
        return data, 0
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    starts, ends = starts[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(reach) - 1]])]
    if words:
        enough = np.array([b - a >= LENGTH or whole_words(data, a, b) >= words for a, b in zip(starts.tolist(), ends.tolist())])
        starts, ends = starts[enough], ends[enough]
    return b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])), len(starts)


def _remove(words: int) -> Column:
    @F.arrow_udf(REMOVED)
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for i, text in enumerate(texts.to_pylist()):
            data = (text or "").encode()
            own = spans[i].values.to_numpy() if spans[i].is_valid else np.empty(0, np.int64)
            kept, n = without_spans(data, own // SPAN, own // SPAN + own % SPAN, words)
            rows.append((kept, len(data), len(data) - len(kept), n))
        kept, size, removed, n = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, n))], ["kept", "n_bytes", "n_removed", "n_spans"]
        )

    return remove.asNondeterministic()


def remove_repeats(docs: DataFrame, length: int = LENGTH, out: str = "passages", words: int = 0) -> DataFrame:
    """``docs`` with a struct ``out``: kept (bytes), n_bytes, n_removed and n_spans.

    A null text is empty.  Repeated rows lose their whole text if it has at
    least ``length`` bytes, as each occurs elsewhere.  A column named ``out`` is
    replaced.  ``docs`` is read several times and should come from files."""
    docs = docs.drop(out)
    key = fresh("key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select(F.col(key).alias("key"), "text"), length)
    spans = spans.select(F.col("key").alias(key), F.col("spans").alias("_spans"))
    # Only texts that may lose something are shuffled to meet their spans.
    flag = fresh("flag")
    flagged = keyed.withColumn(flag, hashfilter.may_hold(spans, key)(key))
    cut = flagged.where(flag).join(spans.hint("merge"), key, "left").withColumn(out, _remove(words)("text", "_spans"))
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size, none = F.octet_length(body).cast("long"), F.lit(0).cast("long")
    whole = flagged.where(~F.col(flag)).withColumn(
        out, F.struct(body.alias("kept"), size.alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"))
    )
    return cut.select(*docs.columns, out).union(whole.select(*docs.columns, out))


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: what was removed, and a SHA-256 of what is left."""
    found = remove_repeats(docs.select("doc_id", "text"))
    return found.select("doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """``docs`` with repeated passages of at least ``length`` bytes cut from ``text``.

    Of those under LENGTH bytes, only passages of at least ``words`` words go.

    A letter that a cut parts is dropped; ``n_chars``, where it exists, is
    counted anew.  Texts that lose nothing are unchanged."""
    out = fresh("passages")
    found = remove_repeats(docs, length, out, words)
    text = F.when(F.col(f"{out}.n_removed") == 0, F.col("text")).otherwise(_readable()(f"{out}.kept"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col(f"{out}.n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def _readable() -> Column:
    @F.arrow_udf("string")
    def readable(data: pa.Array) -> pa.Array:
        return pa.array([x.decode("utf-8", "ignore") if x is not None else None for x in data.to_pylist()], pa.string())

    return readable
