"""Composed jobs: estimation, archive processing and incremental refresh."""
