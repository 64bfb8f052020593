"""Stateless operators on event streams.

Each works unchanged on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import contains_literal

Predicate = Callable[[Column, Column], Column]
Mapper = Callable[[Column], Column]


def stream_filter(df: DataFrame, predicate: Predicate) -> DataFrame:
    """Keep events for which ``predicate(key, value)`` is true.

    A null predicate result drops the event.  Written as a plain ``where`` so
    the condition reaches the Parquet scan as a pushed filter.
    """
    return df.where(predicate(F.col("key"), F.col("value")))


def keep_containing(df: DataFrame, needle: str = "1") -> DataFrame:
    """Keep events whose value is non-null and contains ``needle`` literally.

    Null keys pass; an empty needle keeps every non-null value.
    """
    return stream_filter(
        df, lambda _key, value: value.isNotNull() & contains_literal(value, needle)
    )


def map_values(df: DataFrame, mapper: Mapper) -> DataFrame:
    """Replace each value with ``mapper(value)``; key, position and time stay."""
    return df.withColumn("value", mapper(F.col("value")))


def tap(df: DataFrame, stage: str, columns: tuple[str, ...] = ("partition", "offset", "key", "value", "ts")) -> DataFrame:
    """Audit rows for the records passing a labelled stage.

    The tap is a separate DataFrame, not a side effect inside the pipeline, so
    the pipeline's own plan keeps its pushed filters and code generation.
    """
    return df.select(F.lit(stage).alias("stage"), *[F.col(c) for c in columns])
