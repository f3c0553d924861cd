"""Streaming jobs replayed over archived input."""
