"""Transformations from DataFrames to DataFrames, statistics and models."""
