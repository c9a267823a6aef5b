"""Reusable DataFrame operators: keyed merges, first row per key, integrity checks."""
