"""Master data publishing, manual review corrections and point-in-time matching."""
