"""Reusable table operators: integrity checks, dense surrogate keys and table writes."""

from carestar.operators.integrity import (
    IntegrityError,
    duplicate_keys,
    enforce,
    null_counts,
    overlong_values,
    unmatched_rows,
)
from carestar.operators.keys import number_rows
from carestar.operators.tables import TransientFolder, read_table, write_table

__all__ = [
    "IntegrityError",
    "duplicate_keys",
    "enforce",
    "null_counts",
    "overlong_values",
    "unmatched_rows",
    "number_rows",
    "read_table",
    "write_table",
    "TransientFolder",
]
