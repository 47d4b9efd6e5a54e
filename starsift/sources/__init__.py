"""Readers, writers and stored tables. Paths may be on any Hadoop-compatible file system."""
