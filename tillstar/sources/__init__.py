"""Data sources and sinks: Parquet directories, databases, CSV exports and message logs."""
