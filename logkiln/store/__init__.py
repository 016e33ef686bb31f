"""Table storage: plain Parquet folders written to a staging location and published with an atomic rename."""
