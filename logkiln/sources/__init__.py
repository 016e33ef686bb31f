"""Data sources for log records: files, JSON envelopes and Parquet datasets."""
