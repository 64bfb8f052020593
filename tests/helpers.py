"""Helpers for building small record tables in tests."""

from __future__ import annotations

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from keyflow.sources.topics import RECORD_SCHEMA

BASE_MS = 1_704_067_200_000


def records(spark, rows, start_ms: int = 0):
    """Rows of ``[key, value, ts_ms]`` or ``[key, value, ts_ms, partition,
    offset]`` as a record DataFrame; the offset defaults to the row's
    position and the partition to 0."""
    out = []
    for i, r in enumerate(rows):
        key, value, ts_ms = r[0], r[1], r[2]
        partition = r[3] if len(r) > 3 else 0
        offset = r[4] if len(r) > 4 else i
        out.append((partition, offset, pd.Timestamp(ts_ms + start_ms, unit="ms", tz="UTC").to_pydatetime(), key, value))
    return spark.createDataFrame(out, RECORD_SCHEMA)


def write_records(folder, name, rows):
    """Write rows of ``(partition, offset, ts_ms, key, value)`` as one file."""
    table = pa.table(
        {
            "partition": pa.array([r[0] for r in rows], pa.int32()),
            "offset": pa.array([r[1] for r in rows], pa.int64()),
            "ts": pa.array([r[2] * 1000 for r in rows], pa.timestamp("us", tz="UTC")),
            "key": pa.array([r[3] for r in rows], pa.string()),
            "value": pa.array([r[4] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def _sort_key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def rows_of(df, *cols):
    """Rows of ``df`` as sorted tuples; nulls sort last."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_sort_key)


def sorted_rows(rows):
    return sorted(rows, key=_sort_key)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ["input_a", "input_b", "input_c", "input_d", "input_e", "wire_log", "topic_catalog"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def counting_reads(df):
    """``df``, and a counter of the rows that were read from it by all uses so far."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read
