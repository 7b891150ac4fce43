"""Column functions for measures, timestamps and JSON, using only built-in Spark expressions."""
