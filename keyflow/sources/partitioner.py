"""The log partition that a producer picks for a key.

Producers hash the key's bytes with 32-bit MurmurHash2, so records of one key share
a partition, and topics with equal partition counts are co-partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0x9747B28C
#: The hash function's multiplier.
MULTIPLIER = np.uint32(0x5BD1E995)


def _stirred(words: np.ndarray) -> np.ndarray:
    words = words * MULTIPLIER
    return (words ^ (words >> np.uint32(24))) * MULTIPLIER


def hash_all(texts: pa.Array) -> np.ndarray:
    """MurmurHash2 of the UTF-8 bytes of many strings, which advance together by four
    bytes a step; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = bytes(texts.buffers()[2] or b"") + bytes(4)
    words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    start, size = ends[:-1], np.diff(ends)
    h = np.uint32(SEED) ^ size.astype(np.uint32)
    rows, done = np.flatnonzero(size >= 4), 0
    while len(rows):
        h[rows] = (h[rows] * MULTIPLIER) ^ _stirred(words[start[rows] + done])
        done += 4
        rows = rows[size[rows] >= done + 4]
    rest = size % 4
    rows = np.flatnonzero(rest)
    left = words[(start + size - rest)[rows]] & ((1 << 8 * rest[rows]) - 1).astype(np.uint32)
    h[rows] = (h[rows] ^ left) * MULTIPLIER
    h = (h ^ (h >> np.uint32(13))) * MULTIPLIER
    return h ^ (h >> np.uint32(15))


def murmur2(text: Column | str) -> Column:
    """MurmurHash2 of a string's UTF-8 bytes, as a number from 0 to 2^32 - 1; null
    for null."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(hash_all(texts).astype(np.int64), mask=np.asarray(texts.is_null()))

    return hashed(text)


def key_partition(key: Column | str, partitions: int) -> Column:
    """Partition number of a key among ``partitions``; null for a null key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(partitions)).cast("int")
