"""Sources and sinks: project tables, delivered CSV files, dated Parquet snapshots, JDBC."""
