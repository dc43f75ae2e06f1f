"""Asset similarity: correlated pairs, co-movement groups, nearest neighbours and market factor."""
