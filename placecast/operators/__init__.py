"""Transformations and reports that take and return DataFrames."""
