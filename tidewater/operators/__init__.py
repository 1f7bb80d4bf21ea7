"""Operators: cleaning, high-water marks, merge upsert and column checks."""
