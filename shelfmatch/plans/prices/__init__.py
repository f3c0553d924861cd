"""Offer and price queries."""
