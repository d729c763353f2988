"""Structured Streaming versions of the ingest and count jobs, restartable from
their checkpoints without losing or double counting rows."""
