"""Readers and writers: Parquet tables, delimited text, graph files and word-vector text."""
