"""Column expressions that use only Spark's built-in functions, with no Python UDFs."""
