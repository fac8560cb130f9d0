"""Sources and sinks: Parquet zones, publishing, and CSV export files."""
