"""DataFrame operators: blocking, matching, fuzzy joins, ranking and clustering."""
