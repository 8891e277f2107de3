"""Warehouse jobs: landing to bronze, bronze to silver, silver to the star schema and its views."""
