"""Readers and writers: tab-separated exports, catalog tables, partitioned sinks."""
