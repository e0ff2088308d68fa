"""Spark MLlib classifiers for imbalanced binary labels, and utilities to compare them."""
