"""Sources and sinks: Parquet tables, CSV files, stage directories and versioned tables."""
