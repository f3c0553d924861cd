"""Queries for pair scoring, best-match selection and ranking."""
