"""Data quality checks for late, missing, malformed or inconsistent feed rows."""
