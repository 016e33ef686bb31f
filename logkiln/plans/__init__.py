"""Jobs that modify stored tables: loading, parsing, repairing, archiving and publishing."""
