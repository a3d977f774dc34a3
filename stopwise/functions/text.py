"""Expressions for parsing numbers and sanitizing names in free text."""

from __future__ import annotations

from stopwise.functions.sql import literal

_NUMBER_IN_TEXT = r"-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
_INTEGER = r"^[+-]?[0-9]++\z"
_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_VALID_NAME_START = r"^(?:\p{L}|\.(?![0-9]))"
_INVALID_NAME_CHARS = r"[^\p{L}0-9._]"


def first_number(text: str) -> str:
    """Extract the first number, ignoring commas: '2,400 cc' gives 2400, 'not sure' gives null."""
    extracted = (
        f"regexp_extract(replace({text}, ',', ''), {literal(_NUMBER_IN_TEXT)}, 0)"
    )
    return f"double(nullif({extracted}, ''))"


def is_integer(text: str) -> str:
    """Check whether the text consists only of ASCII digits with an optional sign."""
    return f"({text} RLIKE {literal(_INTEGER)})"


def is_number(text: str) -> str:
    """Check whether the text is an unpadded decimal number, with optional sign and exponent."""
    return f"({text} RLIKE {literal(_DECIMAL)})"


def safe_name(text: str) -> str:
    """Sanitize a name to letters, digits, dots and underscores: '18-24' becomes 'X18.24'."""
    prefix = f"IF({text} RLIKE {literal(_VALID_NAME_START)}, '', 'X')"
    return (
        f"concat({prefix}, regexp_replace({text}, {literal(_INVALID_NAME_CHARS)}, '.'))"
    )
