"""Reusable DataFrame operators: dedup, versions, legs, windows, constraints, merges."""
