"""Blocking of listings and products by manufacturer."""
