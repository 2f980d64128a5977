"""Column-level helpers built from Spark's native expressions."""
