"""Domain-agnostic DataFrame operators: deduplication, lookups, merges and graph algorithms."""
