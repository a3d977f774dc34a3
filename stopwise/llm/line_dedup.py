"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join:

1. Each line's tokens are ordered by rarity. Lines with the same token set are deduplicated, keeping
   the first.
2. Each set is indexed by its prefix tokens, and the length, positional and bitmap filters select
   blocks of candidate lines from each posting list. A list that is too long for one task goes
   through the same filters in tiles, generated only where length and position allow a match.
3. Text is fetched only for the candidates, and their Jaccard similarity is verified block by block.

One earlier match is enough to remove a line. An oversized block is therefore first deduplicated
within each strip, and only the remaining lines are compared with the whole block, as far as their
size bounds allow.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm import frames, line_filters, prefixes, size_classes, tiles
from stopwise.operators.joins import lookup
from stopwise.sources.workspace import checkpoint

# Approximate number of postings from one posting list that a task filters at a time.
STRIP_POSTINGS = 25_000
_SIGHTINGS = 50
_POSTINGS_PER_PART = 100_000
_NON_WHITESPACE = r"[^ \t-\r]"


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, drop_emptied: bool = False
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines`` (0-based).

    Lines end at a line feed. Each line is split on ASCII whitespace into a set of tokens, with A-Z
    lowercased, compared by a 64-bit hash. A line is removed if its Jaccard similarity to any earlier
    line, kept or not, is at least ``threshold``. Lines are ordered by ``doc_id``, then by line
    number. Blank lines are always kept.

    Every row is returned, unless ``drop_emptied`` is set, which drops documents that had non-blank
    lines and lost them all. A null text stays null and has no lines. Rows with a null id sort last,
    and rows with the same id are ordered by a hash of their text. Exact duplicate rows count as one
    document and get the same result. Empty input gives an empty result. Existing columns with the
    same names as the outputs are overwritten. Even a very long text is processed whole, using about
    twenty times its size in memory.
    """
    threshold_fraction = prefixes.as_fraction(threshold)
    texts = docs.select(frames.row_key().alias("row_key"), "text")

    with frames.scratch_tables(docs.sparkSession, "line-dedup") as keep:
        first_occurrence = F.min(
            F.struct("row_key", "line_no", "size", "prefix", "bitmap")
        )
        signatures = keep(
            prefixes.compute_set_signatures(texts, 1, threshold_fraction, by_line=True)
            .filter("size > 0")
            .groupBy("fingerprint.a", "fingerprint.b")
            .agg(first_occurrence.alias("first"))
            .select("first.*", F.monotonically_increasing_id().alias("line"))
        )
        locations = signatures.select("line", "row_key", "line_no", "size")
        candidates = keep(
            _join_line_texts(
                keep(_find_candidates(signatures, threshold_fraction, keep)),
                locations,
                texts,
            )
        )
        unique_lines = locations.join(
            _find_duplicate_lines(candidates, threshold_fraction, keep), "line", "anti"
        )
        kept_col = frames.unique_column_name(docs, "kept")
        kept_line_numbers = checkpoint(
            unique_lines.groupBy("row_key").agg(
                F.collect_list("line_no").alias(kept_col)
            )
        )

    joined = frames.join_by_row_key(docs, kept_line_numbers)
    if drop_emptied:
        joined = joined.filter(
            F.isnotnull(kept_col) | ~frames.text_or_empty().rlike(_NON_WHITESPACE)
        )
    rewritten = frames.let(_lines(), partial(_rebuild_document, F.col(kept_col)))
    return frames.with_fields(
        joined, rewritten, ["n_lines", "removed_lines", "text"]
    ).drop(kept_col)


def _lines() -> Column:
    return F.split("text", "\n")


def _find_candidates(
    signatures: DataFrame, threshold: Fraction, keep: frames.Materializer
) -> DataFrame:
    """Return rows of ``block``, ``line`` and the size of its ``largest`` possible match in that block.

    Every pair of similar lines shares at least one block.
    """
    spark = signatures.sparkSession
    posting_input = signatures.select("line", "size", "prefix", "bitmap")

    # Detect long posting lists from a small sample. This only affects how lists are split across tasks.
    sample_fraction = min(1.0, _SIGHTINGS / STRIP_POSTINGS)
    long_lists = keep(
        signatures.sample(sample_fraction, seed=0)
        .select(F.explode("prefix").alias("hash"))
        .groupBy(F.shiftrightunsigned("hash", 32).alias("block"))
        .agg(
            F.ceil(F.count("*") / (sample_fraction * STRIP_POSTINGS)).alias("n_strips")
        )
        .filter("n_strips > 1")
    )
    long_slots = long_lists.select(
        F.shiftright("block", 32 - line_filters.SLOT_BITS)
    ).distinct()
    is_long = np.zeros(1 << line_filters.SLOT_BITS, bool)
    is_long[long_slots.toArrow()[0].to_numpy()] = True
    broadcast_is_long = spark.sparkContext.broadcast(is_long)

    def build_postings(
        posting_fn: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        return posting_input.mapInArrow(
            lambda batches: (
                posting_fn(batch, broadcast_is_long.value, threshold)
                for batch in batches
            ),
            schema,
        )

    n_postings = (
        signatures.agg(F.sum(F.col("size") * float(1 - threshold) + 1)).first()[0] or 0
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(int(n_postings) // _POSTINGS_PER_PART, 8 * n_tasks)
    packed = build_postings(
        partial(line_filters.post_short, n_parts=n_parts), line_filters.PACKED_SCHEMA
    )
    filter_fn = partial(line_filters.blocks_of_lists, threshold=threshold)
    candidates = frames.map_groups(packed, "part", filter_fn, line_filters.BLOCK_SCHEMA)
    if is_long.any():
        unpacked = keep(
            build_postings(line_filters.post_long, line_filters.UNPACKED_SCHEMA)
        )
        candidates = candidates.union(
            _find_long_list_candidates(
                lookup(unpacked, long_lists, "block"), threshold, keep
            )
        )
    return candidates.groupBy("block", "line").agg(F.max("largest").alias("largest"))


def _find_long_list_candidates(
    postings: DataFrame, threshold: Fraction, keep: frames.Materializer
) -> DataFrame:
    """Find candidate blocks in posting lists that are too long for one task.

    The dense (``crowded``) lines from all strips of a list form a single block. The other lines are
    filtered against the whole list.
    """
    strip = F.pmod(F.xxhash64("line"), F.coalesce("n_strips", F.lit(1)))
    strips = postings.withColumn("tile", F.xxhash64("block", strip)).drop("n_strips")
    flag_dense = partial(line_filters.with_crowds, threshold=threshold)
    schema = f"{strips.drop('tile').schema.toDDL()}, crowded boolean"
    flagged = keep(frames.map_groups(strips, "tile", flag_dense, schema))

    dense = flagged.filter("crowded")
    weighted = flagged.withColumn("weight", F.lit(1))
    representatives = keep(dense.groupBy("block").agg(F.min("line").alias("leader")))
    dense_blocks = lookup(dense, representatives, "block").select(
        "leader", "line", "largest"
    )
    tiled = size_classes.assign_tiles(
        weighted.filter("NOT crowded"), weighted, "line", STRIP_POSTINGS, keep
    )
    filter_fn = partial(line_filters.blocks_of_tiles, threshold=threshold)
    return frames.map_groups(tiled, "tile", filter_fn, line_filters.BLOCK_SCHEMA).union(
        dense_blocks
    )


def _join_line_texts(
    candidates: DataFrame, locations: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each candidate to its line text, splitting each document only once."""
    candidates_by_doc = (
        candidates.join(locations, "line")
        .groupBy("row_key")
        .agg(
            F.collect_list(
                F.struct("block", "line", "line_no", "size", "largest")
            ).alias("wanted")
        )
    )
    candidates_with_text = frames.let(
        _lines(),
        lambda lines: F.transform(
            "wanted", lambda c: c.withField("text", lines[c["line_no"]])
        ),
    )
    return (
        texts.join(candidates_by_doc.hint("shuffle_hash"), "row_key")
        .select("row_key", F.inline(candidates_with_text))
        .distinct()
        .select("*", "row_key.*", tiles.weight())
        .drop("row_key")
    )


def _find_duplicate_lines(
    candidates: DataFrame, threshold: Fraction, keep: frames.Materializer
) -> DataFrame:
    """Return each ``line`` that is similar to an earlier line in one of its blocks."""

    def verify(tiled: DataFrame) -> DataFrame:
        return tiles.multiply_tiles(
            tiled, 1, threshold, _select_later_lines, "line long"
        )

    capacity = tiles.compute_strip_capacity(candidates)
    strips = keep(tiles.count_strips(candidates, capacity))
    matched = keep(verify(tiles.assign_strip_tiles(candidates, strips)))
    if strips.isEmpty():
        return matched

    large_block_lines = unmatched = keep(lookup(candidates, strips, "block", "semi"))
    while True:
        n_before = unmatched.count()
        unmatched = keep(unmatched.join(matched, "line", "anti"))
        remaining_strips = keep(tiles.count_strips(unmatched, capacity))
        if remaining_strips.isEmpty() or 2 * unmatched.count() > n_before:
            return matched.union(
                verify(
                    size_classes.assign_tiles(
                        unmatched, large_block_lines, "line", capacity, keep
                    )
                )
            )
        matched = matched.union(
            keep(verify(tiles.assign_strip_tiles(unmatched, remaining_strips)))
        )


def _select_later_lines(
    rows: pa.RecordBatch, pairs: tiles.SimilarPairs
) -> pa.RecordBatch:
    left, right = pairs.left, pairs.right
    order = np.lexsort(
        [rows[name].to_numpy() for name in ("line_no", "text_hash", "id")]
    )
    rank = np.argsort(order)
    line_ids = rows["line"].to_numpy()
    later_rows = np.where(rank[left] > rank[right], left, right)[
        line_ids[left] != line_ids[right]
    ]
    return pa.record_batch({"line": line_ids[np.flatnonzero(np.bincount(later_rows))]})


def _rebuild_document(kept: Column, lines: Column) -> Column:
    """Build the result struct for one document, given the numbers of the non-blank lines to keep."""
    empty_array = F.array().cast("array<int>")
    line_numbers = F.coalesce(
        F.transform(lines, lambda _, line_no: line_no), empty_array
    )
    kept = F.coalesce(kept, empty_array)
    blank = F.filter(
        F.array_except(line_numbers, kept),
        lambda line_no: ~lines[line_no].rlike(_NON_WHITESPACE),
    )
    return frames.let(
        F.sort_array(F.concat(kept, blank)),
        lambda retained: F.struct(
            F.size(line_numbers).alias("n_lines"),
            F.array_except(line_numbers, retained).alias("removed_lines"),
            F.when(F.size(retained) == F.size(line_numbers), F.col("text"))
            .otherwise(
                F.array_join(
                    F.transform(retained, lambda line_no: lines[line_no]), "\n"
                )
            )
            .alias("text"),
        ),
    )
