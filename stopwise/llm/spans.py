"""Column expressions that find regex matches in a text and replace spans of it.

Offsets are in code points. Each expression runs in roughly linear time in the text length,
regardless of the number of matches: Spark never rescans the text from the start for a match.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopwise.llm.frames import let

# Texts are split into chunks of this many code points for fast random access by offset.
_CHUNK_SIZE = 128


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return let(values.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``value``, ``start`` and exclusive ``end``."""

    def add_offsets(segments: Column) -> Column:
        matches = segments["found"]
        gaps = segments["gaps"]
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: F.struct(
                matches[i].alias("value"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(matches.alias("found"), F.split(text, pattern).alias("gaps")),
        add_offsets,
    )


def partition_point(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items that satisfy ``predicate`` by binary search. They must form a prefix."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(predicate(F.get(items, candidate - 1)), candidate).otherwise(
            count
        )

    max_exponent = F.ceil(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), search_step)


def with_running_max_end(spans: Column, body: Callable[[Column], Column]) -> Column:
    """Call ``body`` with an array whose element ``i`` is the max end of the first ``i`` sorted spans."""
    return let(prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), body)


def replace(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by start and may overlap."""

    def apply_replacements(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            first_chunk, n_chunks = (
                (count / _CHUNK_SIZE).cast("int") for count in (start, length)
            )
            covering_text = F.array_join(
                F.slice(chunks, first_chunk + 1, n_chunks + 2), ""
            )
            return F.substring(covering_text, start % _CHUNK_SIZE + 1, length)

        segments = F.transform(
            spans,
            lambda span, i: F.when(
                span["end"] > max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            ),
        )
        tail = slice_text(F.element_at(max_ends, -1), F.size(chunks) * _CHUNK_SIZE)
        return F.concat(F.array_join(segments, ""), tail)

    replaced_text = let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
        lambda chunks: with_running_max_end(
            spans, lambda max_ends: apply_replacements(chunks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)
