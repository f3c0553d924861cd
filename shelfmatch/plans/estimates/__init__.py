"""Approximate statistics for when exact computation is too expensive."""
