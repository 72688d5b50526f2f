"""Transformations and queries, implemented as functions from DataFrames to DataFrames."""
