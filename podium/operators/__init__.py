"""Reusable DataFrame operators: keys, joins, audit columns, merges and checks."""
