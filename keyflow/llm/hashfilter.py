"""A set of hashes as a bit field of bounded size that workers can hold.

It never misses a hash that it was built from and may accept others, more of
them the fuller it is.  Use it to leave out rows early, before an exact step."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the most bits: 16 MB, whatever the number of hashes.
SIZE = 27
#: Bits of the field for each one that is set, if that takes fewer.
ROOM = 32
_MASK = (1 << SIZE) - 1


class HashFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found, mask = np.ones(len(hashes), bool), np.uint64(64 * len(self.words) - 1)
        for shift in (0, SIZE):
            spot = (hashes.view(np.uint64) >> np.uint64(shift)) & mask
            found &= (self.words[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1
        return found


def build(hashes: DataFrame, column: str) -> HashFilter:
    """The filter of a column of 64-bit hashes.  Bits are combined before the shuffle."""
    hashes = hashes.where(F.col(column).isNotNull())
    spots = F.array(*(F.shiftrightunsigned(F.col(column), s).bitwiseAND(_MASK) for s in (0, SIZE)))
    rows = hashes.select(F.explode(spots).alias("spot"))
    bit = F.expr("shiftleft(1L, cast(spot & 63 as int))")
    got = rows.groupBy(F.shiftright("spot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (SIZE - 6), np.uint64)
    words[got["at"].to_numpy()] = got["bits"].to_numpy().view(np.uint64)
    held = int(np.bitwise_count(words).sum())
    while len(words) > 64 and 32 * len(words) >= ROOM * held:
        # Both halves in one: the highest bit of each place no longer counts.
        words = words[: len(words) // 2] | words[len(words) // 2 :]
    return HashFilter(words)


def may_hold(hashes: DataFrame, column: str) -> Column:
    """Arrow function of a column of 64-bit hashes: whether ``hashes`` may hold each.

    Null is held by none."""
    known = hashes.sparkSession.sparkContext.broadcast(build(hashes, column))

    @F.arrow_udf("boolean")
    def held(values: pa.Array) -> pa.Array:
        found = known.value(values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        return pa.array(found & ~np.asarray(values.is_null()))

    return held.asNondeterministic()
