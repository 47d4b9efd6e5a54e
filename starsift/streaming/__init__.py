"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its tables and checkpoint in one output directory, and resumes from it with
exactly-once semantics. There are no watermarks, so late data is never dropped.
"""
