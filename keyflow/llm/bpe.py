"""Byte-pair encoding and decoding with a published vocabulary.

Each word is merged with a segment tree over the ranks of its adjacent pairs:
the root holds the leftmost pair of the lowest rank, and a merge updates only
the leaves beside it.  Words repeat, so each worker remembers the ids of the
words it has seen, up to a fixed number.

The vocabulary file is read once by the driver and broadcast (about 2 MB, its
size does not depend on the data).
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import small_batches

ENCODED = "struct<ids:array<int>,decoded:string>"
#: Words as the vocabulary splits them, once lower-cased; white space separates.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
_NO_PAIR = 1 << 62


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairTree:
    """Minimum over the pairs of a word; a leaf is rank * 2**32 + position."""

    def __init__(self, leaves: list[int]):
        size = 1
        while size < len(leaves):
            size *= 2
        self.size = size
        self.nodes = [_NO_PAIR] * size + leaves + [_NO_PAIR] * (size - len(leaves))
        nodes = self.nodes
        for i in range(size - 1, 0, -1):
            a, b = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = a if a < b else b

    def set(self, at: int, value: int) -> None:
        nodes = self.nodes
        i = at + self.size
        nodes[i] = value
        while i > 1:
            other = nodes[i ^ 1]
            low = value if value < other else other
            i >>= 1
            if nodes[i] == low:
                return
            nodes[i] = value = low


class BytePairCoder:
    """Encodes and decodes with the vocabulary of a tokenizers JSON file.

    Supported files: byte-level BPE with an end-of-word suffix, NFC and lower
    case as normalisers, no decoder (decoded tokens are joined by spaces)."""

    def __init__(self, definition: str, remember: int = 300_000):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.vocab = vocab
        self.merges = {
            (vocab[a], vocab[b]): (rank << 32, vocab[a + b]) for rank, (a, b) in enumerate(map(tuple, merges))
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(1 + max([*vocab.values(), *self.special.values()]), object)
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        self.letters = byte_letters()
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def merge(self, piece: str) -> list[int]:
        """Ids of one word."""
        letters = [self.letters[b] for b in piece.encode()]
        letters[-1] += self.suffix
        ids = [self.vocab[x] for x in letters if x in self.vocab]
        n, merges = len(ids), self.merges
        if n < 2:
            return ids
        new = [0] * n
        leaves = []
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                new[i] = found[1]
                leaves.append(found[0] + i)
            else:
                leaves.append(_NO_PAIR)
        tree = PairTree(leaves)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (best := tree.nodes[1]) < _NO_PAIR:
            i = best & 0xFFFFFFFF
            gone = after[i]
            ids[i], ids[gone] = new[i], -1
            after[i] = right = after[gone]
            if gone < n - 1:
                tree.set(gone, _NO_PAIR)
            if right < n:
                before[right] = i
            for at, nxt in ((before[i], i), (i, right)):
                if at < 0:
                    continue
                found = merges.get((ids[at], ids[nxt])) if nxt < n else None
                if found:
                    new[at] = found[1]
                    tree.set(at, found[0] + at)
                elif at < n - 1:
                    tree.set(at, _NO_PAIR)
        return [i for i in ids if i >= 0]

    def _words(self, text: str) -> list[bytes]:
        text = unicodedata.normalize("NFC", text)
        # One letter at a time, so a capital sigma never takes its word-final form.
        pieces, known, out = self.pieces.findall(text.replace("Σ", "σ").lower()), self.known, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.merge(piece), np.int32).tobytes()
                if len(piece) < 64:
                    if len(known) >= self.remember:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as 32-bit integers."""
        if self.specials is None or "<" not in text:
            return np.frombuffer(b"".join(self._words(text)), np.int32)
        out: list[bytes] = []
        for part in self.specials.split(text):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                out += self._words(part)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids].tolist())


@lru_cache(2)
def shared_coder(definition: str) -> BytePairCoder:
    """One coder for each vocabulary and worker, so its memory of words lasts."""
    return BytePairCoder(definition)


def coder(definition) -> Column:
    """Arrow function of a text column: its ids and their decoded text.

    ``definition`` is a broadcast of the vocabulary file's text.  Null and
    empty texts give no ids and an empty text."""

    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        codec = shared_coder(definition.value)
        ids = [codec.encode(t or "") for t in texts.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = pa.array(np.concatenate([np.empty(0, np.int32), *ids]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array([codec.decode(x) for x in ids], pa.string())],
            ["ids", "decoded"],
        )

    return encode.asNondeterministic()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with a column ``out``: a struct of ``ids`` and ``decoded``.

    ``vocabulary`` is the path of a tokenizers JSON file on the driver.  A
    column named ``out`` in the input is replaced."""
    small_batches(docs)
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.withColumn(out, coder(definition)(F.col(text)))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of its decoded text."""
    coded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"),
    )
