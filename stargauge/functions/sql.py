"""Spark SQL string builders for expression lists too long to build one Column call at a time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Whole-stage codegen supports aggregates of up to 100 fields; wider ones run many times slower.
MAX_SUMS = 64


def literal(value: float | int | str | None) -> str:
    """Format a value as a SQL literal. Floats become bit-exact doubles and None a null double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    return f"({value})"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given SQL expressions."""
    return f"array({', '.join(elements)})"


def element_at_index(values: Iterable[float | int | str | None], index: str) -> str:
    """Build a zero-based SQL array lookup that yields null for a null or out-of-range index."""
    return f"get({array(map(literal, values))}, {index})"


def struct(fields: Mapping[str, float | int | str]) -> str:
    """Build a SQL struct from a mapping of field names to Python values."""
    return f"struct({', '.join(f'{literal(value)} AS {name}' for name, value in fields.items())})"


def is_in(column: str, values: Iterable[float | int | str]) -> str:
    """Build a SQL `IN` predicate, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"
