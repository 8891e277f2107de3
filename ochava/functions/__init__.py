"""Scalar column expressions for data cleaning, using only Spark built-in functions."""
