"""DataFrame operators: selection, joins, merges, purges, reports and audits."""
