"""Fallback matching passes for listings that the main rules leave unmatched."""
