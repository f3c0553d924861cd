"""Model training and inference queries."""
