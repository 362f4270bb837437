"""Structured Streaming jobs that keep the snapshot store and monitoring tables up to date."""
