"""Reusable DataFrame operators: distributions, comparison, deduplication,
banded running sums and windows that stay parallel under skewed keys."""
