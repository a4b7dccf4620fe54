"""Batch jobs: each reads the store, applies operators and commits its results."""
