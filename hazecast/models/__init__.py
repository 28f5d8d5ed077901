"""Regression model training, inference and persistence."""
