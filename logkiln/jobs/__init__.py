"""Built-in jobs that run on a folder of Parquet datasets; see `logkiln.sources.datasets`.

Each job is a function `(spark, data_dir)` that returns a DataFrame. Jobs that write data also accept an `output`
folder. If it is omitted, they write to the shared folder and the data lasts only as long as the application.
Jobs never modify `data_dir`.
"""
