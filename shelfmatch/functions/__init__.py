"""Column functions for text normalisation, string metrics, timestamps and monetary amounts."""
