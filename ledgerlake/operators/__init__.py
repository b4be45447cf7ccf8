"""Relational operators: joins, latest rows, interval overlap, diffs and upserts."""
