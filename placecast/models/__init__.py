"""Fitting, tuning and explaining the regression models."""
