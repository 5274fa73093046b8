"""Column expressions for registry values, using only built-in Spark functions."""
