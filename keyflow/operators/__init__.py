"""Stream and table operators over record DataFrames."""

from keyflow.operators.aggregates import reduce_by_key, running_reduce
from keyflow.operators.scan import ordered_scan
from keyflow.operators.joins import asof_join, windowed_join
from keyflow.operators.streams import keep_containing, map_values, stream_filter, tap
from keyflow.operators.tables import (
    changelog,
    latest_per_key,
    snapshot,
    snapshot_as_of,
    table_filter,
    table_map_values,
)

__all__ = [
    "asof_join",
    "changelog",
    "keep_containing",
    "latest_per_key",
    "map_values",
    "ordered_scan",
    "reduce_by_key",
    "running_reduce",
    "snapshot",
    "snapshot_as_of",
    "stream_filter",
    "table_filter",
    "table_map_values",
    "tap",
    "windowed_join",
]
