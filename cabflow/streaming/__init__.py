"""Structured Streaming forms of the layer builds and the two questions."""

from cabflow.streaming.layers import (
    file_stream,
    claim_sink,
    start_bronze_to_silver,
    start_landing_to_bronze,
    start_question,
    stream_checkpoint,
    table_stream,
    use_rocksdb_state,
)

__all__ = [
    "file_stream",
    "claim_sink",
    "start_bronze_to_silver",
    "start_landing_to_bronze",
    "start_question",
    "stream_checkpoint",
    "table_stream",
    "use_rocksdb_state",
]
