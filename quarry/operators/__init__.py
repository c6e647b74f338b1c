"""Relational building blocks composed from DataFrame operators."""

from quarry.operators.relational import (
    histogram_of_counts,
    not_in,
    parts_by_size,
    replicated,
    replicated_if_small,
    top_k,
    union_all,
)

__all__ = [
    "histogram_of_counts",
    "not_in",
    "parts_by_size",
    "replicated",
    "replicated_if_small",
    "top_k",
    "union_all",
]
