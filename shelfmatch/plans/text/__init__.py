"""Text normalization, tokenization and string similarity metrics."""
