"""Stateless batch transformations from DataFrames to DataFrames."""
