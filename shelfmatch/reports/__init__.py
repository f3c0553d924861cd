"""Matching reports: drop-off reasons, sensitivity to settings and match quality."""
