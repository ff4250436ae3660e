"""Incremental versions of the ingestion and roll-up jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder and writes with
idempotent sinks, so it can be stopped and restarted at any point without
losing or double counting rows.
"""
