"""Spark runtime utilities for all jobs: shared storage, size limits and concurrent actions."""
