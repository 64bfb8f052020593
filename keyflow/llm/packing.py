"""Packing tokenised documents into fixed-length training sequences.

Documents become token pieces no longer than a sequence.  How pieces combine
is decided on the histogram of their lengths alone, which never has more
entries than a sequence has tokens:

1. enumerate patterns of a few lengths that fill a sequence exactly,
2. fit how often each is used by non-negative least squares,
3. round the counts down, and place what is left by best fit, longest first.

The plan is a short list of slots.  Each piece then takes the slot of its rank
among the pieces of its length; ranks are counted within small groups, so a
length that most pieces share is never ordered in one task.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyflow.llm.bpe import byte_letters
from keyflow.llm.common import fresh, small_batches, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Takes a text as one piece.
WHOLE = r"[\s\S]+"
#: White space that SPLIT keeps in one piece, but in such runs can't take in.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
#: Shares of the fitted repeat counts that are tried before rounding down.
ROUNDING = (1.0, 0.9, 0.7, 0.4)


# -- tokens --------------------------------------------------------------

@lru_cache(2)
def byte_level_encoding(definition: str, split: str = SPLIT):
    """The byte-level vocabulary of a tokenizers JSON file, as a tiktoken encoding.

    Both give the same ids, tiktoken several times faster.  It needs ids that
    follow the merge order, which is checked."""
    import tiktoken

    spec = json.loads(definition)
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(pair)] for pair in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the vocabulary's ids do not follow its merge order")
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=split,
        mergeable_ranks={bytes(map(value.__getitem__, token)): i for token, i in vocab.items()},
        special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
    )


def encode(definition: str, text: str) -> np.ndarray:
    """Token ids of a text of any length."""
    coding = byte_level_encoding(definition)
    if not LONG_SPACE.search(text):
        return coding.encode_to_numpy(text, allowed_special="all")
    out = []
    special = "|".join(map(re.escape, sorted(coding.special_tokens_set, key=len, reverse=True)))
    for part in re.split(f"({special})", text) if special else [text]:
        start = 0
        for run in LONG_SPACE.finditer(part):
            # The last space before a word belongs to that word.
            end = run.end() - (run.end() < len(part))
            out += [coding.encode_to_numpy(part[start : run.start()], allowed_special="all")]
            out += [byte_level_encoding(definition, WHOLE).encode_to_numpy(part[run.start() : end])]
            start = end
        out.append(coding.encode_to_numpy(part[start:], allowed_special="all"))
    return np.concatenate(out)


def cut(ids: np.ndarray, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: a shorter first one, then full ones."""
    first = len(ids) % longest
    starts = range(first, len(ids), longest)
    return [(0, first)] * (first > 0) + [(s, longest) for s in starts]


def token_pieces(definition, longest: int, end: int) -> Column:
    """Arrow function of a text column: its token pieces, ids as little-endian
    32-bit integers.  Null and empty texts give the end token alone."""

    @F.arrow_udf(PIECE)
    def pieces(texts: pa.Array) -> pa.Array:
        number, start, length, data, ends = [], [], [], [], [0]
        for text in texts.to_pylist():
            ids = np.append(encode(definition.value, text or ""), end).astype("<u4")
            for i, (s, n) in enumerate(cut(ids, longest)):
                number.append(i)
                start.append(s)
                length.append(n)
                data.append(ids[s : s + n].tobytes())
            ends.append(len(number))
        rows = pa.StructArray.from_arrays(
            [pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
            ["piece", "start", "length", "ids"],
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return pieces.asNondeterministic()


def tokenize_documents(
    docs: DataFrame, vocabulary: str, longest: int = SEQUENCE_LENGTH, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids (binary)."""
    small_batches(docs)
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select("doc_id", token_pieces(definition, longest, end)(F.col("text")).alias("p"))
    return rows.select("doc_id", F.explode("p").alias("p")).select("doc_id", "p.*")


# -- plan ------------------------------------------------------------------


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of two or three lengths (0: none), longest first, that fill a
    sequence exactly."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    rows = [np.empty((0, 3), np.int64)]
    for longest in lengths:
        rest = capacity - longest
        if rest <= longest and rest > 0 and present[rest]:
            rows.append(np.array([[longest, rest, 0]]))
        second = lengths[(lengths <= longest) & (2 * lengths >= rest) & (lengths < rest)]
        second = second[present[rest - second]]
        rows.append(np.column_stack([np.full(len(second), longest), second, rest - second]))
    return np.concatenate(rows)


def fit_repeats(shapes: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths best match ``counts``.

    Minimises the squared error by multiplicative updates, which keep every
    repeat count non-negative.  Each step is linear in the number of patterns."""
    if not len(shapes):
        return np.zeros(0)
    scale = max(1.0, counts.max())
    target = counts / scale
    weight = (shapes > 0).astype(float)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(shapes.ravel(), (weight * x[:, None]).ravel(), len(counts))

    wanted = (target[shapes] * weight).sum(1)
    x = np.full(len(shapes), target.sum() / (3 * len(shapes)))
    for _ in range(steps):
        x *= wanted / np.maximum((used(x)[shapes] * weight).sum(1), 1e-12)
    return x * scale


def plan(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """How to pack pieces with these length counts: (lengths, repeats) pairs.

    Uses every piece exactly once.  Empty counts give an empty plan."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] += count
    out: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        out.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    shapes = patterns(np.flatnonzero(left), capacity)
    repeats = fit_repeats(shapes, left.astype(float))
    # Rounding further down leaves more short pieces to fill gaps with; the
    # fewest sequences win.
    tried = [round_and_fill(shapes, np.floor(share * repeats).astype(np.int64), left, capacity) for share in ROUNDING]
    return out + min(tried, key=lambda packed: sum(n for _, n in packed))


def round_and_fill(
    shapes: np.ndarray, repeats: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Use each pattern as often as ``repeats`` says and pack the residual pieces."""
    left, out = counts.copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] == 0:
            break
        lengths = [int(x) for x in shapes[k] if x]
        n = min(int(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n > 0:
            out.append((tuple(lengths), n))
            for x in lengths:
                left[x] -= n
    return out + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: equal pieces meet equal gaps in one step."""
    gaps: dict[int, list[list]] = {}  # room left -> [lengths, repeats]
    rooms: list[int] = []

    def open_gap(room: int, lengths: tuple[int, ...], n: int) -> None:
        if room not in gaps:
            gaps[room] = []
            insort(rooms, room)
        gaps[room].append([lengths, n])

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                per = capacity // length
                if full := count // per:
                    open_gap(capacity - per * length, (length,) * per, full)
                if rest := count % per:
                    open_gap(capacity - rest * length, (length,) * rest, 1)
                break
            room = rooms[at]
            lengths, n = gaps[room][-1]
            take = min(n, count)
            if take == n:
                gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                gaps[room][-1][1] -= take
            open_gap(room - length, (*lengths, length), take)
            count -= take
    return [(lengths, n) for found in gaps.values() for lengths, n in found]


def slots(recipe: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """The plan as rows (length, first rank, first sequence, offset), sorted.

    A piece of that length and rank r >= first rank sits in sequence
    first sequence + r - first rank."""
    rows, sequence, rank = [], 0, {}
    for lengths, n in recipe:
        offset = 0
        for length in lengths:
            first = rank.get(length, 0)
            rows.append((length, first, sequence, offset))
            rank[length] = first + n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


# -- pieces to slots ---------------------------------------------------------


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, group_rows: int = 50_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``) and is read
    twice, so it should come from stored files.  Existing columns of those two
    names are replaced.  Pieces of one length are ranked in groups of about
    ``group_rows``."""
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    table = slots(plan(counts, capacity))
    groups = max(1, -(-max(counts.values(), default=0) // group_rows))
    salted = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    order = F.row_number().over(_window(["length", "_group"], ["doc_id", "piece"])) - 1
    sizes = salted.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(_window(["length"], ["_group"]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = sizes.select("length", "_group", before.alias("_before"))
    ranked = salted.withColumn("_order", order).join(bases, ["length", "_group"])
    place = _place(pieces.sparkSession.sparkContext.broadcast(table))
    out = ranked.withColumn("_at", place(F.col("length"), F.col("_before") + F.col("_order")))
    return out.select(*pieces.columns, F.col("_at.sequence_id").alias("sequence_id"), F.col("_at.offset").alias("offset"))


def _window(keys: list[str], order: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _place(table) -> Column:
    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows = table.value
        key = (rows[:, 0] << 48) + rows[:, 1]
        n, r = length.to_numpy(zero_copy_only=False).astype(np.int64), rank.to_numpy(zero_copy_only=False)
        at = rows[np.searchsorted(key, (n << 48) + r, "right") - 1] if len(rows) else rows[:0]
        return pa.StructArray.from_arrays([pa.array(at[:, 2] + r - at[:, 1]), pa.array(at[:, 3])], ["sequence_id", "offset"])

    return place.asNondeterministic()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenised and packed pieces of ``docs`` with their ids.

    Places are found without carrying the ids along."""
    row = fresh("row")
    pieces = stored(tokenize_documents(docs, vocabulary, capacity).withColumn(row, F.monotonically_increasing_id()), "token_pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select(row, "ids"), row).drop(row)


def packed_layout(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece went, with a CRC-32 of its ids in place of the ids."""
    pieces = tokenize_documents(docs, vocabulary, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token_pieces"), capacity)
