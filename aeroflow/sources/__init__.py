"""Sources and sinks: landed CSV files, catalog tables and partitioned Parquet."""
