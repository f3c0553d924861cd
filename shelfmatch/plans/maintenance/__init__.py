"""Incremental maintenance of persisted tables."""
