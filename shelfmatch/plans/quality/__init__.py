"""Evaluation of the matcher against reviewer labels."""
