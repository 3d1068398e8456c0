"""Readers and writers: raw tables, CSV drops, Parquet stores and snapshots."""
