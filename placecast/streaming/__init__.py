"""Structured Streaming jobs for incoming CSV files and the live statistics feed."""
