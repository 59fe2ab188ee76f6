"""Table sources: Parquet tables by name and delivered CSV lines."""
