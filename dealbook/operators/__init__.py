"""Operators: typed entity tables, reports, analyses, merges and snapshots."""
