"""Data quality checks for incoming data, rejected or unclassified rows, and loaded tables."""
