"""Named queries. Each takes a SparkSession and the folder containing the input tables."""
