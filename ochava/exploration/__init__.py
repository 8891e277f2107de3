"""Exploratory analysis of raw listings: profiling and lighter cleaning than the silver load."""
