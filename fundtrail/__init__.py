"""Spark pipelines that turn raw fund holdings into validated daily snapshots and change logs."""

__version__ = "0.2.0"
