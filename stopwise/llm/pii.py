"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers.
Masking those is not enough, since a name or street that co-occurs with an entity can re-identify it.
With probabilities estimated from document frequencies, entity ``c`` has information content
``IC(c) = -log p(c)``, of which term ``t`` discloses ``PMI(c, t) = log(p(c, t) / (p(c) p(t)))``. A
term that discloses too much is generalised to its prefix if that is safe, and redacted otherwise.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm import frames, spans
from stopwise.llm.frames import let
from stopwise.operators.joins import lookup
from stopwise.sources.workspace import checkpoint

TERM_KIND = "term"
REMOVED = "[REMOVED]"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class Detector:
    """Detects one entity type using a Java regex and a validation check on each match.

    ``clue`` is a cheap prefilter regex that must match every text containing a ``pattern`` match.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    # Luhn check: double every second digit from the right and sum the digits of the result.
    luhn_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    checksum = F.aggregate(luhn_digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, r"[0-9]\.[0-9]"
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, "[0-9][ -]?[0-9]"),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, r"\+[0-9]"),
)


def sanitise(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.9,
    window: int = 10,
    everywhere: bool = True,
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``replacement``) and the ``sanitised`` text.

    Span offsets are in code points. Spans are sorted by start, then by detector order, with terms
    last. A term co-occurs with an entity when it is within ``window`` words of it. It is masked if it
    discloses at least ``max_disclosure`` of the entity's information content, even if they co-occur
    only once. Terms are masked in all documents, or with ``everywhere=False`` only in documents that
    contain an entity.

    Every row is returned and counts as one document, even if it is a duplicate or has no id. A null
    text has no spans and stays null. Empty input gives an empty result. Existing columns with the
    output names are overwritten. Long texts are not chunked and need about 50x their size in heap.
    """
    mentions = F.concat(*(_find_mentions(d, rank) for rank, d in enumerate(detectors)))
    text = F.col("text")
    target_docs = docs if everywhere else docs.filter(F.size(mentions) > 0)

    with frames.scratch_tables(docs.sparkSession, "disclosure") as materialize:
        contexts = materialize(
            docs.select(_extract_context(text, mentions, window).alias("found"))
        )
        risky_terms = materialize(
            _find_risky_terms(docs, contexts, max_disclosure, materialize)
        )
        occurrences = target_docs.select(
            frames.row_key().alias("row_key"), "text"
        ).select("row_key", F.posexplode(_extract_terms(text)).alias("place", "term"))
        masked_terms = checkpoint(
            lookup(occurrences, risky_terms, "term", "inner")
            .groupBy("row_key")
            .agg(F.collect_set(F.struct("place", "replacement")).alias("spans"))
        )

    all_spans = _merge_spans(
        mentions, _find_term_spans(text, F.col("spans"), len(detectors))
    )
    return (
        frames.join_by_row_key(docs.drop("spans", "sanitised"), masked_terms)
        .withColumn("spans", all_spans)
        .withColumn("sanitised", spans.replace(text, F.col("spans")))
    )


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


def _with_generalisations(terms: Column) -> Column:
    return let(
        F.array_distinct(terms),
        lambda t: F.array_union(t, F.transform(t, _generalise_term)),
    )


def _make_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    """Build a span struct whose leading fields define its sort order."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _find_mentions(detector: Detector, rank: int) -> Column:
    """Return the ``span`` and ``entity`` of each valid match."""

    def make_mention(match: Column) -> Column:
        return F.struct(
            _make_span(
                match, rank, detector.kind, F.lit(f"[{detector.kind.upper()}]")
            ).alias("span"),
            F.concat(F.lit(f"{detector.kind}:"), F.lower(match["value"])).alias(
                "entity"
            ),
        )

    text = F.when(F.col("text").rlike(detector.clue), F.col("text")).otherwise("")
    valid_matches = F.filter(
        let(text, lambda candidate: spans.find_matches(candidate, detector.pattern)),
        lambda match: detector.check(match["value"]),
    )
    return F.transform(valid_matches, make_mention)


def _extract_context(text: Column, mentions: Column, window: int) -> Column:
    """Return each mention's ``entity`` and, as ``nearby``, the ``window`` terms on either side."""

    def build_context(mention: Column, words: Column) -> Column:
        def get_nearby_terms(left_end: Column, right_start: Column) -> Column:
            n_left = F.least(left_end, window_size)
            left_words = F.slice(words, left_end - n_left + 1, n_left)
            context_words = F.concat(
                left_words, F.slice(words, right_start + 1, window_size)
            )
            return F.transform(context_words, lambda word: F.lower(word["value"]))

        span, window_size = mention["span"], F.lit(window)
        left_end = spans.partition_point(
            words, lambda word: word["start"] < span["start"]
        )
        right_start = spans.partition_point(
            words, lambda word: word["end"] <= span["end"]
        )
        terms = let(left_end, lambda n: get_nearby_terms(n, right_start))
        return F.struct(mention["entity"].alias("entity"), terms.alias("nearby"))

    def build_contexts(doc_mentions: Column) -> Column:
        word_matches = F.when(
            F.size(doc_mentions) > 0, spans.find_matches(text, _TERM_PATTERN)
        )
        return let(
            word_matches,
            lambda words: F.transform(doc_mentions, lambda m: build_context(m, words)),
        )

    return let(mentions, build_contexts)


def _find_risky_terms(
    docs: DataFrame,
    contexts: DataFrame,
    max_disclosure: float,
    materialize: frames.Materializer,
) -> DataFrame:
    """Return each ``term`` that reaches ``max_disclosure`` for any entity, with its ``replacement``."""
    doc_pairs = F.transform(
        "found",
        lambda mention: F.transform(
            _with_generalisations(mention["nearby"]),
            lambda term: F.concat_ws(" ", term, mention["entity"]),
        ),
    )
    pair = F.explode(F.array_distinct(F.flatten(doc_pairs))).alias("pair")
    cooccurrences = materialize(
        contexts.select(pair)
        .groupBy("pair")
        .agg(F.count("*").alias("n_both"))
        .withColumn("pair", F.split("pair", " ", 2))
        .select(
            F.col("pair")[0].alias("term"), F.col("pair")[1].alias("entity"), "n_both"
        )
    )
    entities = contexts.select(
        F.explode(F.array_distinct("found.entity")).alias("entity")
    )
    entity_counts = entities.groupBy("entity").agg(F.count("*").alias("n_entity"))
    terms = docs.select(
        F.explode(_with_generalisations(_extract_terms(F.col("text")))).alias("term")
    )
    term_counts = terms.groupBy("term").agg(F.count("*").alias("n_term"))

    pair_stats = lookup(cooccurrences, materialize(entity_counts), "entity", "inner")
    pair_stats = lookup(
        pair_stats, materialize(term_counts), "term", "inner", cooccurrences
    )
    information_content = F.log(docs.count() / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_both") / F.col("n_term"))
    risky_pairs = materialize(
        pair_stats.filter(
            F.try_divide(pmi, information_content) >= max_disclosure
        ).select("entity", "term")
    )

    unsafe_terms = risky_pairs.select(
        "entity", F.col("term").alias("general"), F.lit(1).alias("unsafe")
    )
    replacement = F.when(F.count("unsafe") == 0, F.col("general")).otherwise(REMOVED)
    return (
        risky_pairs.filter(~F.col("term").endswith("*"))
        .withColumn("general", _generalise_term(F.col("term")))
        .join(unsafe_terms, ["entity", "general"], "left")
        .groupBy("term", "general")
        .agg(replacement.alias("replacement"))
        .drop("general")
    )


def _find_term_spans(text: Column, masked_terms: Column, rank: int) -> Column:
    term_spans = let(
        spans.find_matches(text, _TERM_PATTERN),
        lambda terms: F.transform(
            masked_terms,
            lambda term: _make_span(
                terms[term["place"]], rank, TERM_KIND, term["replacement"]
            ),
        ),
    )
    return F.when(masked_terms.isNotNull(), term_spans).otherwise(F.array())


def _merge_spans(mentions: Column, term_spans: Column) -> Column:
    """Merge and sort all spans, dropping term spans that are contained in an entity.

    A term that partially overlaps an entity is redacted, as its prefix could leak part of the entity.
    """

    def resolve_overlaps(sorted_spans: Column, max_ends: Column) -> Column:
        def resolve_span(span: Column, i: Column) -> Column:
            is_term = span["kind"] == TERM_KIND
            overlaps = (span["start"] < max_ends[i]) | (
                F.get(sorted_spans, i + 1)["start"] < span["end"]
            )
            replacement = F.when(is_term & overlaps, REMOVED).otherwise(
                span["replacement"]
            )
            fields = (span[name].alias(name) for name in ("kind", "start", "end"))
            resolved = F.struct(*fields, replacement.alias("replacement"))
            return F.when(~is_term | (span["end"] > max_ends[i]), resolved)

        return F.filter(
            F.transform(sorted_spans, resolve_span), lambda span: span.isNotNull()
        )

    return let(
        F.sort_array(F.concat(mentions["span"], term_spans)),
        lambda sorted_spans: spans.with_running_max_end(
            sorted_spans, lambda ends: resolve_overlaps(sorted_spans, ends)
        ),
    )
