"""Readers and writers: input tables, CSV exports held as rows, table sinks."""
