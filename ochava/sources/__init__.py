"""Data sources and sinks: landing files, extracts, warehouse tables and scratch storage."""
