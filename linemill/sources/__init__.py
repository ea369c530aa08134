"""Sources and sinks: text directories, record layouts, Parquet tables and persisted results."""
