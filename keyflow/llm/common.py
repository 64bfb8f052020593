"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import new_run_dir


#: Rows and bytes of an Arrow batch.  Texts are long, and both the JVM and the Python
#: worker hold a batch, or several where functions follow each other.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


def small_batches(df: DataFrame) -> None:
    """Have the session send texts to Python in small batches."""
    conf = df.sparkSession.conf
    for name, limit in BATCH_LIMITS.items():
        if not 0 < int(conf.get(name).rstrip("bB")) <= limit:
            conf.set(name, str(limit))


def return_freed_memory() -> None:
    """Have the C library give large freed blocks back to the system at once.

    Spark keeps Python workers between tasks; otherwise each keeps the most that
    any of its tasks needed."""
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        mmap_threshold = -3
        library.mallopt(mmap_threshold, 1 << 20)


return_freed_memory()


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered until ``limit`` words are held.

    The memory is only a shortcut: a forgotten word hashes to the same value."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Shared by all operators that run in a worker.
HASHES = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive entries."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i : i + n] + np.uint64(i + 1))
    return out


def remainder_of_id(column: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo ``modulus``; decides held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later steps then start from files that every executor can reach, also after
    an executor is lost."""
    return _written(df, new_run_dir(df.sparkSession, job))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`stored` whose tables are removed at the end of the block.

    What is built from them has to be stored before that."""
    root = new_run_dir(spark, "temporary")
    try:
        yield lambda df, name: _written(df, f"{root}/{name}")
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def balanced_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    Labels with fewer rows give all of them.  The choice is the same on every
    run and needs no sort; at most twice the stated number is returned."""
    counts = {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return df.limit(0)
    share = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_000)) / 1_000_000.0
    keep = F.lit(False)
    for value, count in sorted(counts.items(), key=lambda x: str(x[0])):
        keep = keep | ((F.col(label) == F.lit(value)) & (share < min(1.0, per_label / count)))
    return df.where(keep).limit(2 * per_label * len(counts))


def fresh(name: str) -> str:
    """A column name that no input table uses."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
