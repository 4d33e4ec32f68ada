"""Scans of raw trace files (CSV, TSV, gzip JSON shards) and output sinks."""
