"""DataFrame operators: conforming, deduplication, joins, writers and checks."""
