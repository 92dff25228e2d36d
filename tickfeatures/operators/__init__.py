"""DataFrame operators: decoding, windows, validation, store upkeep, lag."""
