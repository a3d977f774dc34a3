"""Detect licences by the digest of their canonical text.

All copies of a licence are identical after normalisation, so a hash join on SHA-256 finds them. The
same lookup finds licences, headers and notices embedded in other texts, as passages of whole lines
or sentences. A passage is hashed only if its prefix and length match a known text, so the cost does
not grow with the catalogue.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.functions.sql import literal
from stopwise.llm import frames, licence_texts, licence_wording
from stopwise.operators.joins import lookup
from stopwise.sources.tables import from_rows
from stopwise.sources.workspace import checkpoint

MAX_BROADCAST_DIGESTS = 200_000
_PREFIX_LENGTH = 16
# Positions in a text's digest array: the full text, "all rights reserved", then the passages.
_WHOLE, _RESERVATION = 0, 1


def scan_licences(
    docs: DataFrame, known: DataFrame | None = None, max_shapes: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``licence``, ``licences`` and ``terms`` for each row.

    ``digest`` is the hash of the full canonical text, and ``licence`` is set if it matches a known
    text. ``licences`` is the sorted list of licences matched by any span of whole lines or
    sentences. ``terms`` is their most restrictive category, or ``unknown``. An "all rights reserved"
    after a copyright notice counts only if nothing else matches, as many open licences begin that way.

    ``known`` has the columns ``licence``, ``terms`` and ``text``, and replaces the built-in
    catalogue. If several licences share a text, the first by name is reported. Terms not in
    ``licence_texts.LICENCE_CATEGORIES`` rank as most restrictive. The distinct (prefix, length) pairs
    of the known texts are sent to every task; more than ``max_shapes`` of them raise ``ValueError``.

    A null or empty text has the digest of the empty string and matches nothing. Rows with a null id
    and duplicate rows each get a result, other columns are ignored, and empty input gives an empty
    result. Even a very long text is processed whole, using about ten times its size in memory.
    """
    if known is None:
        schema = "licence string, terms string, text string"
        known = from_rows(docs.sparkSession, licence_texts.build_known_texts(), schema)
    catalogue = checkpoint(_build_catalogue(known))
    prefix_index = _PrefixLengthIndex.of(catalogue, max_shapes)
    known_digests = catalogue.drop("opening", "length")

    texts = docs.select(frames.doc_id(), F.xxhash64("text").alias("text_hash"), "text")
    exploded_digests = F.posexplode(_compute_digests(prefix_index)).alias(
        "unit", "digest"
    )
    doc_digests = texts.select("doc_id", "text_hash", exploded_digests).filter(
        F.isnotnull("digest")
    )
    if catalogue.count() <= MAX_BROADCAST_DIGESTS:
        joined = doc_digests.join(F.broadcast(known_digests), "digest", "left")
    else:
        joined = lookup(checkpoint(doc_digests), known_digests, "digest")

    def aggregate_matches(condition: Column) -> Column:
        licences = F.sort_array(F.collect_set(F.when(condition, F.col("licence"))))
        terms = F.coalesce(
            F.max(F.when(condition, F.col("strictness")))["terms"], F.lit("unknown")
        )
        return F.struct(licences.alias("licences"), terms.alias("terms"))

    is_full_text = F.col("unit") == _WHOLE
    is_content = F.col("unit") != _RESERVATION
    has_content_match = F.bool_or(is_content & F.isnotnull("licence"))
    return (
        joined.filter(is_full_text | F.isnotnull("licence"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.max(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.when(has_content_match, aggregate_matches(is_content))
            .otherwise(aggregate_matches(~is_content))
            .alias("verdict"),
            F.count_if(is_full_text).alias("copies"),
        )
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "digest", "licence", "verdict.*")
    )


def _build_catalogue(known: DataFrame) -> DataFrame:
    """Return one row per ``digest``, with its ``opening``, ``length``, ``licence`` and ``strictness``."""
    category_position = F.array_position(
        F.lit(list(licence_texts.LICENCE_CATEGORIES)), F.col("terms")
    )
    rank = F.when(category_position > 0, category_position).otherwise(
        len(licence_texts.LICENCE_CATEGORIES) + 1
    )
    entry = F.struct(
        "licence", F.struct(rank.alias("rank"), "terms").alias("strictness")
    )
    canonical_text = F.array_join(
        licence_wording.canonical_segments(frames.text_or_empty()), ""
    )
    return (
        known.filter(F.isnotnull("licence"))
        .select(
            F.explode(F.array_remove(F.array(canonical_text), "")).alias("wording"),
            entry.alias("entry"),
        )
        .groupBy(
            F.sha2("wording", 256).alias("digest"),
            F.left("wording", F.lit(_PREFIX_LENGTH)).alias("opening"),
            F.length("wording").alias("length"),
        )
        .agg(F.min("entry").alias("entry"))
        .select("digest", "opening", "length", "entry.*")
    )


@dataclass(frozen=True)
class _PrefixLengthIndex:
    """The ``lengths`` of the known canonical texts, keyed by their first ``width`` characters."""

    width: int
    lengths: dict[str, list[int]]

    @classmethod
    def of(cls, catalogue: DataFrame, max_shapes: int) -> _PrefixLengthIndex:
        prefix_length_pairs = (
            catalogue.select("opening", "length")
            .distinct()
            .limit(max_shapes + 1)
            .collect()
        )
        if len(prefix_length_pairs) > max_shapes:
            raise ValueError(
                f"the known texts have over {max_shapes} shapes; raise max_shapes"
            )
        width = min((len(prefix) for prefix, _ in prefix_length_pairs), default=0)
        lengths = {}
        for prefix, length in sorted(prefix_length_pairs):
            lengths.setdefault(prefix[:width], []).append(length)
        return cls(width, lengths)

    def passage_digests(self, segments: Column) -> Column:
        """Return the digests of the segment spans whose prefix and length match a known text."""
        if not self.lengths:
            return F.array().cast("array<string>")
        width = F.lit(self.width)

        def get_prefix(segment: Column, start: Column) -> Column:
            heads = F.transform(
                F.slice(segments, start + 1, width), lambda s: F.left(s, width)
            )
            head = F.left(segment, width)
            return F.when(F.length(head) == width, head).otherwise(
                F.left(F.array_join(heads, ""), width)
            )

        def hash_candidate_spans(prefix: Column, start: Column) -> Column:
            lengths = F.element_at(F.expr(literal(self.lengths)), prefix)
            digests = frames.let(
                lengths,
                lambda known_lengths: _span_digests(segments, start, known_lengths),
            )
            return F.when(prefix.isin(*self.lengths), digests)

        return F.flatten(
            F.array_compact(
                F.transform(F.transform(segments, get_prefix), hash_candidate_spans)
            )
        )


def _span_digests(segments: Column, start: Column, lengths: Column) -> Column:
    """Return the digests of the spans that begin at segment ``start`` (0-based) and match one of ``lengths``."""

    def make_state(n_segments: Column, n_chars: Column, ends: Column) -> Column:
        return F.struct(
            n_segments.alias("n_pieces"), n_chars.alias("n_letters"), ends.alias("ends")
        )

    def add_segment(acc: Column, segment: Column) -> Column:
        n_segments = acc["n_pieces"] + 1
        n_chars = acc["n_letters"] + F.length(segment)
        ends = F.when(
            F.array_contains(lengths, n_chars), F.array_append(acc["ends"], n_segments)
        )
        return make_state(n_segments, n_chars, ends.otherwise(acc["ends"]))

    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    ends = F.aggregate(
        F.slice(segments, start + 1, F.array_max(lengths)), initial_state, add_segment
    )["ends"]
    return F.transform(
        ends, lambda n: F.sha2(F.array_join(F.slice(segments, start + 1, n), ""), 256)
    )


def _compute_digests(prefix_index: _PrefixLengthIndex) -> Column:
    text = frames.text_or_empty()
    reserved_digest = F.when(
        licence_wording.has_rights_reserved(text),
        F.sha2(F.lit("allrightsreserved"), 256),
    )

    def build_digests(segments: Column) -> Column:
        full_digest = F.sha2(F.array_join(segments, ""), 256)
        return F.concat(
            F.array(full_digest, reserved_digest),
            F.array_distinct(prefix_index.passage_digests(segments)),
        )

    return frames.let(licence_wording.canonical_segments(text), build_digests)
