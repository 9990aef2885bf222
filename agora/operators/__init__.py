"""DataFrame operators over forum tables: lookups, joins, counts, checks, threads."""
