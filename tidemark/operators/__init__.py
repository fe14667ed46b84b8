"""DataFrame operators: conforming, filters, counts, version merges, table rewrites."""
