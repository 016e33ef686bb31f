"""Read-only reports on Bronze and Silver. Each report is a function that takes DataFrames and returns a DataFrame."""
