"""General DataFrame operators: quality rules, joins, aggregation, ranking and paging."""
