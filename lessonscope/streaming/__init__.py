"""Structured Streaming versions of the reports.

Streams read new Parquet files as they land.  Results go to a folder of
per-batch outputs, ``batch-<id>/<token>``, each a complete Parquet write;
a batch replayed after a restart finds its output already committed and
writes nothing, so every batch counts exactly once.
"""
