"""Generic DataFrame operators: visibility, deduplication, history, joins, quality."""
