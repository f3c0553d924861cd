"""Diagnostics for unmatched records and sensitivity to match settings."""
