"""Input table readers and the Parquet tables that store job output."""
