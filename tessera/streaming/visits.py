"""Streaming parse of the visit log into the typed visit table and a quarantine.

Parsing is stateless, so each output is a plain streaming Parquet file sink:
the sink's own commit log makes it exactly-once across restarts, and readers
of the folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.weblog import parse_visits, rejected_visits, valid_visits


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def visit_parse_streams(stream: DataFrame, table: str, quarantine: str, checkpoint_root: str,
                        available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over the same source: valid lines to ``table``, the rest with a
    reason to ``quarantine``."""
    parsed = parse_visits(stream)
    q_valid = _sink(valid_visits(parsed), table, f"{checkpoint_root}/valid", available_now)
    q_rejected = _sink(rejected_visits(parsed), quarantine, f"{checkpoint_root}/quarantine", available_now)
    return q_valid, q_rejected
