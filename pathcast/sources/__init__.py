"""Readers and writers: declared-schema table scans, text inputs, partitioned sinks."""
