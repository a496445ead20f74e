"""Column expression helpers. Parameters typed `str` accept a column name or any Spark SQL expression."""
