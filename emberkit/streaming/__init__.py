"""Structured Streaming jobs.

Each job is a class constructed from its static inputs and a directory. ``writers(stream)`` returns
the stream writers to start, and ``result()`` reads their output so far. Checkpoints and tables are
stored in the directory, so a job created on the same directory resumes with exactly-once semantics.
"""
