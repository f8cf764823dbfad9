"""Readers and writers. Locations may be local paths or any Hadoop-compatible URI."""
