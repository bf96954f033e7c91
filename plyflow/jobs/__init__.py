"""Batch jobs. Each takes input DataFrames and an output path, and returns the data it wrote."""
