"""Folding (key, value) rows into a map column."""

from __future__ import annotations


def series_map(key: str, value: str) -> str:
    """Aggregate: a map from key to value with keys sorted (one value per key expected)."""
    return f"map_from_entries(array_sort(collect_list(named_struct('key', {key}, 'value', {value}))))"
