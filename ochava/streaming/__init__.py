"""Streaming jobs for incoming files and rows. Each can be stopped and restarted at any time."""
