"""Readers and writers for capture files, Parquet tables, the event log, the registry and exports."""
