"""Readers and writers: exported topics, raw connector records, sink folders."""

from keyflow.sources.generator import LOAD_TOPICS, generate_records
from keyflow.sources.sinks import (
    read_sink,
    read_sink_stream,
    route_by_topic,
    write_sink,
)
from keyflow.sources.topics import (
    INPUT_TOPICS,
    OUTPUT_TOPICS,
    RECORD_SCHEMA,
    distinct_records,
    read_topic,
    read_topic_stream,
    with_ts_ms,
)
from keyflow.sources.wire import (
    WIRE_SCHEMA,
    decode_utf8,
    decode_wire,
    kafka_sink_frame,
    kafka_source_options,
    read_kafka_stream,
    read_wire,
    read_wire_stream,
)

__all__ = [
    "LOAD_TOPICS",
    "generate_records",
    "kafka_sink_frame",
    "INPUT_TOPICS",
    "OUTPUT_TOPICS",
    "RECORD_SCHEMA",
    "WIRE_SCHEMA",
    "decode_utf8",
    "decode_wire",
    "distinct_records",
    "kafka_source_options",
    "read_kafka_stream",
    "read_sink",
    "read_sink_stream",
    "read_topic",
    "read_topic_stream",
    "read_wire",
    "read_wire_stream",
    "route_by_topic",
    "with_ts_ms",
    "write_sink",
]
