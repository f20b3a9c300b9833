"""Spark jobs that predict a player's finishing place from end-of-match statistics."""

__version__ = "0.1.0"
