"""Batch jobs. Each job takes a SparkSession and a data directory and returns a DataFrame."""
