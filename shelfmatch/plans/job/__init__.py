"""End-to-end runs of the matching job on archived input."""
