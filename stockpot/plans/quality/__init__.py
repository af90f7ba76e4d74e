"""Data quality checks for records, feed files and feed lines."""
