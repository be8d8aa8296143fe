"""Reusable DataFrame operators."""

from rawreport.operators.relational import (
    HOT_KEY_ROWS,
    GateError,
    copies_of,
    keep_groups,
    multiset_difference,
    number_rows,
    require_empty,
    row_number_of,
    split_hot_keys_join,
    top_per_group,
    top_with_ties,
)

__all__ = [
    "HOT_KEY_ROWS",
    "GateError",
    "copies_of",
    "keep_groups",
    "multiset_difference",
    "number_rows",
    "require_empty",
    "row_number_of",
    "split_hot_keys_join",
    "top_per_group",
    "top_with_ties",
]
