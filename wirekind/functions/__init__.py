"""Column expressions composed of built-in Spark functions. Each takes column names and returns a Column."""
