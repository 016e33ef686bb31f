"""Models trained on the logs. Training and scoring run as Spark jobs, and models are saved as Parquet tables."""
