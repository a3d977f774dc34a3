"""Feature engineering expressions: ratios, buckets, calendar flags and argmax class selection."""

from __future__ import annotations

from collections.abc import Sequence

from stopwise.functions.missing import finite
from stopwise.functions.sql import literal

# Time-of-day labels and the boundary hours between them.
DAY_PERIODS = ("Off_Peak", "Morning_Peak", "Midday", "Evening_Peak", "Off_Peak")
DAY_BREAKS = (6, 9, 16, 19)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def safe_ratio(numerator: str, divisor: str) -> str:
    """Divide, returning 0 for a finite divisor <= 0, otherwise null if an input is not finite."""
    finite_numerator = finite(numerator)
    finite_divisor = finite(divisor)
    return f"IF({finite_divisor} <= 0, 0D, {finite_numerator} / {finite_divisor})"


def bucketize(number: str, breaks: Sequence[float], labels: Sequence[str]) -> str:
    """Map a finite number to its bucket label. Each bucket includes its lower bound."""
    if len(labels) != len(breaks) + 1:
        raise ValueError("there must be one more band than there are breaks")
    value = finite(number)
    when_clauses = " ".join(
        f"WHEN {value} < {literal(upper_bound)} THEN {literal(label)}"
        for upper_bound, label in zip(breaks, labels)
    )
    return (
        f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {literal(labels[-1])} END"
    )


def time_category(hour: str) -> str:
    """Map an hour to its time-of-day label, defaulting to 'Unknown'."""
    return f"coalesce({bucketize(hour, DAY_BREAKS, DAY_PERIODS)}, 'Unknown')"


def is_weekend(date: str) -> str:
    """Check whether the date is a Saturday or Sunday; null unless it is a valid yyyy-MM-dd date."""
    return f"IF({date} RLIKE {literal(_ISO_DATE)}, weekday(try_cast({date} AS date)) >= 5, NULL)"


def argmax_class(scores: str, labels: str) -> str:
    """Return the label with the highest score, taking the first on ties."""
    return f"get({labels}, int(array_position({scores}, array_max({scores}))) - 1)"
