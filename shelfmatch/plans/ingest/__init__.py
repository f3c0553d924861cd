"""Queries that parse, validate and export raw JSON Lines input."""
