"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Counting: every task counts the words and word pairs of its texts and sends
them, as packed arrays, to the owner of their hash range, which adds them up.

Model: the filter holds a gram once for each power of two that its count
reaches.  A count is read back by probing level after level until one is
missing, so common grams cost more probes and each gram only a few bits.  Every
hash range has a segment of its own in the shared folder, and their number grows
with the text, so no gram is left out and no task needs more than one segment.

Scoring: every task sends the different grams of its texts to their segments,
which answer with a byte for each, and the answers meet the texts again.

Within its range a gram goes by 32 bits of its hash.  A range holds a few million
grams at any size of the corpus, so one in a thousand or fewer meets another, which
is less than the filter's own errors.  Words keep 64 bits for their exact counts.

Exact counts: the most frequent words, a bounded number, are broadcast.  All
other words of the texts are looked up by a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import HASHES, mix, remainder_of_id, small_batches, stored

#: Hash of the token that ends each text; no word contains a line break.
END = b"\n"
TEXTS, WORD, PAIR = 0, 1, 2
PACKED = "kind int, slice int, grams binary, counts binary"
SEGMENT = "kind int, slice int, grams binary, counts binary, bits binary"
ASKED = "block bigint, kind int, slice int, data binary, places binary"
SCORED = "struct<n_tokens:bigint,n_known:bigint,known_log:double,rare:array<bigint>>"
#: Bytes of text for each hash range that one task adds up.
SLICE_BYTES = 16 << 20
#: Most words that are broadcast with their counts.
FREQUENT_WORDS = 1_000_000
PROBES, BITS_PER_ENTRY = 6, 9
#: Tokens that a task counts before it sends their grams on.
COUNTED_TOKENS = 4_000_000
#: Tokens of the texts whose grams are looked up together.
ASKED_TOKENS = 2_000_000
#: Tokens that are counted up in one numpy step.
BLOCK = 400_000


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words, with the letters A-Z lower-cased, and of the end."""
    return HASHES.of([*(text or "").encode().lower().split(), END])


def pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first follows an end."""
    before = np.concatenate([HASHES.of([END]), words[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


# -- counting ---------------------------------------------------------------


def _slice(grams: np.ndarray, slices: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def short(grams: np.ndarray) -> np.ndarray:
    """What tells grams of one hash range apart: their lower 32 bits."""
    return grams.astype(np.uint32)


def gram_counts(texts: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """The filter's segment of each hash range, with exact counts of its words, and the number of ranges."""
    small_batches(texts)
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices = int(size // SLICE_BYTES) + 1

    def count(batches):
        words, held = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.append(tokens(text))
                held += len(words[-1])
            if held > COUNTED_TOKENS:
                yield from counted(words)
                words, held = [], 0
        if words:
            yield from counted(words)

    def counted(words: list[np.ndarray]):
        for kind, found in ((WORD, words), (PAIR, [pairs(w) for w in words])):
            grams, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(_slice(grams, slices), np.arange(slices + 1))
            parts = [(s, a, b) for s, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            held = short(grams) if kind == PAIR else grams
            yield _packed([(kind, s, held[a:b], counts[a:b]) for s, a, b in parts])

    def add(part: pa.Table) -> pa.Table:
        kind, number = part["kind"][0].as_py(), part["slice"][0].as_py()
        grams, counts = _unpacked(part, np.uint32 if kind == PAIR else np.uint64)
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        grams, counts = grams[starts], np.add.reduceat(counts, starts)
        segment = _packed([(kind, number, grams, counts) if kind == WORD else (kind, number, grams[:0], counts[:0])])
        bits = pa.array([filter_segment(short(grams), counts.astype(np.int64), 1).tobytes()], pa.binary())
        return pa.Table.from_batches([segment]).append_column("bits", bits)

    found = texts.select(text).mapInArrow(count, PACKED)
    return stored(found.groupBy("kind", "slice").applyInArrow(add, SEGMENT), "gram_counts"), slices


def _packed(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.int32()),
            pa.array([r[1] for r in rows], pa.int32()),
            pa.array([r[2].tobytes() for r in rows], pa.binary()),
            pa.array([r[3].astype(np.uint64).tobytes() for r in rows], pa.binary()),
        ],
        ["kind", "slice", "grams", "counts"],
    )


def _unpacked(part, grams: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(part[c].to_pylist()), kind) for c, kind in (("grams", grams), ("counts", np.uint64)))


def word_rows(packed: DataFrame, below: int) -> DataFrame:
    """word and n of the words counted fewer than ``below`` times."""

    def rows(batches):
        for batch in batches:
            grams, counts = _unpacked(batch)
            few = counts < below
            yield pa.RecordBatch.from_arrays([pa.array(grams[few].view(np.int64)), pa.array(counts[few].astype(np.int64))], ["word", "n"])

    return packed.where(F.col("kind") == WORD).mapInArrow(rows, "word bigint, n bigint")


def count_sizes(packed: DataFrame) -> tuple[dict[int, int], int]:
    """How many words have each count (above 4096: its power of two), and the sum of all counts."""

    def sizes(batches):
        for batch in batches:
            for found in batch["counts"].to_pylist():
                counts = np.frombuffer(found, np.uint64).astype(np.int64)
                rounded = np.where(counts > 4096, 1 << np.log2(np.maximum(counts, 1)).astype(np.int64), counts)
                value, n = np.unique(rounded, return_counts=True)
                total = [int(counts.sum())] + [0] * (len(value) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(n), pa.array(total[: len(value)], pa.int64())], ["value", "n", "total"])

    rows = packed.where(F.col("kind") == WORD).select("counts").mapInArrow(sizes, "value bigint, n bigint, total bigint")
    found = rows.groupBy("value").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    return {r.value: r.n for r in found}, sum(r.total for r in found)


# -- filter -------------------------------------------------------------------


def levels(counts: np.ndarray, least: int) -> np.ndarray:
    """How many powers of two, from ``least`` up, each count reaches."""
    return np.where(counts >= least, np.log2(np.maximum(counts, 1) / least + 1e-12).astype(np.int64) + 1, 0)


def _spots(grams: np.ndarray, level: int, probe: int, size: np.ndarray | int) -> np.ndarray:
    return mix(grams + np.uint64((level * PROBES + probe + 1) * 0xD6E8FEB86659FD93 % 2**64)) % np.asarray(size, np.uint64)


def filter_segment(grams: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """The bits of one hash range."""
    reach = levels(counts, least)
    size = 64 * (int(reach.sum()) * BITS_PER_ENTRY // 64 + 1)
    bits = np.zeros(size, np.uint8)
    for level in range(int(reach.max(initial=0))):
        held = grams[reach > level]
        for probe in range(PROBES):
            bits[_spots(held, level, probe, size)] = 1
    return np.packbits(bits, bitorder="little")


def filter_levels(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How many levels of a segment hold each gram."""
    reach, active, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
    while len(active):
        for probe in range(PROBES):
            spot = _spots(grams[active], level, probe, 8 * len(bits)).astype(np.int64)
            active = active[(bits[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1]
        reach[active] += 1
        level += 1
    return reach


def level_counts(reach: np.ndarray, least: int = 1) -> np.ndarray:
    """Counts as levels tell them: powers of two, 0 below the least count."""
    return np.where(reach > 0, least * 2.0 ** (reach - 1.0), 0.0)


@dataclass
class GramModel:
    slices: int
    total: int  # N
    distinct: int  # V
    words: np.ndarray  # the most frequent words, sorted, with their exact counts
    counts: np.ndarray
    prior: float = 300.0  # how many tokens the word's own share counts for after each word

    def score(self, single: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it.

        ``single`` and ``pair`` have the filter's counts of the tokens and of
        their pairs with the token before.  The last token is an end, which the
        first token follows, as does the first of each later text."""
        before = np.roll(single, 1)
        # From 2 on, a count lies between two powers of two.
        typical = np.where(single > 1, single * 2**0.5, single)
        alone = np.minimum((typical + 1) / (self.total + self.distinct + 1), 1)
        return np.log10((np.minimum(pair, before) + self.prior * alone) / (before + self.prior))

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of the frequent words among ``words``; 0 for all others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)


def least_within(sizes: dict[int, int], most: int) -> int:
    """The lowest count so that entries of at least that count number at most ``most``."""
    least = 1
    while sum(n for value, n in sizes.items() if value >= least) > most:
        least = least + 1 if least < 4096 else least * 2
    return least


def fit(texts: DataFrame) -> tuple[GramModel, DataFrame, DataFrame]:
    """The model of ``texts`` (text), the counts (word, n) of its rarer words, and
    the filter's segments (kind, slice, bits)."""
    packed, slices = gram_counts(texts)
    sizes, total = count_sizes(packed)
    frequent = least_within(sizes, FREQUENT_WORDS)

    def often(batches):
        for batch in batches:
            grams, counts = _unpacked(batch)
            held = counts >= frequent
            yield _packed([(WORD, 0, grams[held], counts[held])])

    words, counts = _unpacked(packed.where(F.col("kind") == WORD).select("grams", "counts").mapInArrow(often, PACKED).toArrow())
    order = np.argsort(words)
    model = GramModel(slices, total, sum(sizes.values()), words[order], counts[order].astype(np.int64))
    return model, word_rows(packed, frequent), packed.select("kind", "slice", "bits")


# -- scoring ------------------------------------------------------------------


def score_block(m: GramModel, texts: list[np.ndarray]) -> list[tuple]:
    """The SCORED fields of some texts, given their tokens.

    Tokens of all texts are looked up together, each different one once."""
    words = np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    different, back = np.unique(words, return_inverse=True)
    counts = m.exact(different)[back]
    known, log = (np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), np.log10(counts + 1.0)))
    rare = [words[a:b][counts[a:b] == 0].view(np.int64) for a, b in zip(starts, ends)]
    return list(zip(ends - starts, known, log, rare))


def _score(model) -> Column:
    @F.arrow_udf(SCORED)
    def score(texts: pa.Array) -> pa.Array:
        rows, block, held = [], [], 0
        for text in texts.to_pylist():
            block.append(tokens(text))
            held += len(block[-1])
            if held > BLOCK:
                rows += score_block(model.value, block)
                block, held = [], 0
        if block:
            rows += score_block(model.value, block)
        n, known, log, rare = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(log, pa.float64()), pa.array(rare, pa.list_(pa.int64()))],
            ["n_tokens", "n_known", "known_log", "rare"],
        )

    return score.asNondeterministic()


def _asked(rows: list[tuple[int, int, int, bytes, bytes]]) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "kind": pa.int32(), "slice": pa.int32(), "data": pa.binary(), "places": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def _ask(block: int, keys: list[int], texts: list[np.ndarray], slices: int) -> Iterator[pa.RecordBatch]:
    """The texts, as places in a list of their words, and their different grams by hash range."""
    words = np.concatenate(texts)
    different, back, times = np.unique(words, return_inverse=True, return_counts=True)
    # Frequent words get the small places, which compress well.
    by_use = np.argsort(-times, kind="stable")
    place = np.empty(len(different), np.uint32)
    place[by_use] = np.arange(len(different))
    head = np.array([len(keys), *keys, *np.cumsum([len(t) for t in texts])], np.int64)
    # Bytes of the same rank stand together, as the high ones are mostly zero.
    places = zlib.compress(place[back].view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
    yield _asked([(block, TEXTS, block % slices, head.tobytes() + different[by_use].tobytes(), places)])
    for kind, grams in ((WORD, different), (PAIR, np.unique(pairs(words)))):
        ends = np.searchsorted(_slice(grams, slices), np.arange(slices + 1))
        yield _asked([(block, kind, s, short(grams[a:b]).tobytes(), b"") for s, (a, b) in enumerate(zip(ends, ends[1:])) if a < b])


def _answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
    """``asked`` with a byte for each gram: how many powers of two its count reaches."""
    if not len(asked) or asked["kind"][0].as_py() == TEXTS:
        return asked
    data = asked["data"].to_pylist()
    if len(segment):
        bits = np.frombuffer(segment["bits"][0].as_py(), np.uint8)
        data = [filter_levels(bits, np.frombuffer(d, np.uint32)).astype(np.uint8).tobytes() for d in data]
    else:
        data = [bytes(len(d) // 4) for d in data]
    return asked.set_column(asked.schema.get_field_index("data"), "data", pa.array(data, pa.binary()))


def pair_scores(texts: DataFrame, model: GramModel, segments: DataFrame) -> DataFrame:
    """key and score of each text (key, text)."""
    slices = model.slices
    light = GramModel(slices, model.total, model.distinct, model.words[:0], model.counts[:0], model.prior)

    def ask(batches):
        block, keys, found, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                keys.append(key)
                found.append(tokens(text))
                held += len(found[-1])
                if held > ASKED_TOKENS:
                    yield from _ask(block, keys, found, slices)
                    block, keys, found, held = block + 1, [], [], 0
        if keys:
            yield from _ask(block, keys, found, slices)

    def score(block: pa.Table) -> pa.Table:
        rows = sorted(zip(*(block[c].to_pylist() for c in ("kind", "slice", "data", "places"))), key=lambda r: r[:2])
        (_, _, data, places), answers = rows[0], rows[1:]
        head = np.frombuffer(data, np.int64)
        n = int(head[0])
        keys, ends, different = head[1 : n + 1], head[n + 1 : 2 * n + 1], head[2 * n + 1 :].view(np.uint64)
        back = np.ascontiguousarray(np.frombuffer(zlib.decompress(places), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        # Hash ranges follow each other as sorted grams do.
        reach = [np.frombuffer(b"".join(r[2] for r in answers if r[0] == kind), np.uint8) for kind in (WORD, PAIR)]
        single, pair = map(level_counts, reach)
        single[np.argsort(different)] = single.copy()
        at = np.unique(pairs(different[back]), return_inverse=True)[1]
        scores = np.add.reduceat(light.score(single[back], pair[at]), np.concatenate([[0], ends[:-1]]))
        return pa.table({"key": keys, "score": scores})

    asked = texts.select("key", "text").mapInArrow(ask, ASKED).groupBy("kind", "slice")
    answered = asked.cogroup(segments.groupBy("kind", "slice")).applyInArrow(_answer, ASKED)
    return answered.groupBy("block").applyInArrow(score, "key bigint, score double").dropDuplicates(["key"])


def score_texts(docs: DataFrame, model: GramModel, rare: DataFrame, segments: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each row.

    ``base_score`` is the add-one word model with exact counts, ``score`` the
    pair model's log10 probability.  A null or empty text is its end token."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = F.xxhash64("doc_id", "text").alias("key")
    scores = pair_scores(docs.select(key, "text"), model, segments)
    rows = docs.select("doc_id", key, F.monotonically_increasing_id().alias("row"), _score(shared)(F.col("text")).alias("s"))
    rows = stored(rows.select("doc_id", "key", "row", "s.*"), "scores")
    seen = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = seen.join(rare, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_log")
    )
    log = F.col("known_log") + F.coalesce("more_log", F.lit(0.0))
    return rows.join(found, "row", "left").join(scores, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (log - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        "score",
    )


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Score every document, learning only from six sevenths of them by id."""
    fold = F.coalesce(remainder_of_id("doc_id", 7) == 2, F.lit(False))
    scored = score_texts(docs, *fit(docs.where(~fold)))
    return scored.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
