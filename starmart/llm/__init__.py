"""Text-corpus operators: deduplication, tokenising, mixing, search, quality and privacy."""
