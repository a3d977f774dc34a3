"""Missing-value handling: expressions that convert sentinel values to null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from stopwise.functions.sql import literal, literal_list

# Strings that represent null in exported tables, field deliveries and free-text answers.
EXPORT_NULL_TOKENS = ("", "NA")
DELIVERY_NULL_TOKENS = ("", "NA", "N/A")
ANSWER_NULL_TOKENS = ("", "Missing", "missing", "N/A", "NA", "n/a")


def finite(number: str) -> str:
    """Cast to double, replacing NaN and infinities with null."""
    return f"IF(abs(double({number})) < double('inf'), double({number}), NULL)"


def not_nan(number: str) -> str:
    """Cast to double, replacing NaN with null. Infinities are preserved."""
    return f"nanvl(double({number}), NULL)"


def nullify_codes(value: str, codes: Sequence[object]) -> str:
    """Replace the value with null if it exactly matches one of the codes."""
    return f"IF({value} IN ({literal_list(codes)}), NULL, {value})"


def exported(text: str) -> str:
    """Replace the text with null if it exactly matches one of ``EXPORT_NULL_TOKENS``."""
    return nullify_codes(text, EXPORT_NULL_TOKENS)


def answered(text: str) -> str:
    """Nullify ``ANSWER_NULL_TOKENS``, ignoring Unicode whitespace padding. Other text is as is."""
    padding = r"\p{IsWhite_Space}*+"
    pattern = (
        rf"^{padding}(?:{'|'.join(map(re.escape, ANSWER_NULL_TOKENS))}){padding}\z"
    )
    # The regex is slow, so prefilter on the first two characters, which rules out most values.
    prefixes = literal_list(token[:2] for token in ANSWER_NULL_TOKENS)
    is_candidate = f"{text} < '!' OR {text} > '~' OR left({text}, 2) IN ({prefixes})"
    return f"IF(({is_candidate}) AND {text} RLIKE {literal(pattern)}, NULL, {text})"


def as_stored(value: str) -> str:
    """Return the value unchanged, so only null counts as missing."""
    return value
