"""DataFrame operators: deduplication, reshaping, ordering, checks, loads and run history."""
