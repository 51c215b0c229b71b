"""Reusable relational operators: dedupe, surrogate keys, as-of joins, checks, merges."""
