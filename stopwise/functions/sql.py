"""Safe quoting of identifiers and literals in SQL expression strings."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

# Quotes and backslashes would end or alter a string literal; "$" can trigger variable substitution.
_SPECIAL_CHARS = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python scalar, list or dict as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARS.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Mapping):
        return f"map({literal_list(part for entry in value.items() for part in entry)})"
    if isinstance(value, (list, tuple)):
        return f"array({literal_list(value)})"
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL literal")


def literal_list(values: Iterable[object]) -> str:
    """Render values as comma-separated SQL literals, e.g. for ``IN (...)``."""
    return ", ".join(literal(value) for value in values)


def with_pushdown_barrier(expression: str, name: str) -> str:
    """Wrap an expensive expression in a generator so Catalyst does not inline it into filters."""
    return f"explode_outer(array({expression})) AS {quoted(name)}"
