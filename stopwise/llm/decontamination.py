"""Detect evaluation benchmark contamination in a corpus.

The benchmark is hash-partitioned into blocks of bounded size. Tasks build each block's Wu-Manber
buckets and write them to the shared folder. Each worker that scans the corpus loads the blocks
once, reuses them across tasks, and matches each text against all blocks in a single pass.
Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm import frames, ragged, words, wu_manber
from stopwise.llm.words import ALPHANUMERIC, Words
from stopwise.llm.wu_manber import PatternBlock, WuManber
from stopwise.sources import workspace

_WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"
_WINDOWS_PER_PART = 4096
_CHUNK_BYTES = 4 << 20
_RESULT_FIELDS = ["n_words", "n_hit", "item_ids", "spans"]


class _BlockFiles(NamedTuple):
    """The location of a benchmark's block files, and its total word count."""

    folder: str
    names: list[str]
    n_words: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_ratio: Fraction = Fraction(1, 20),
    block_bytes: int = 4 << 20,
    memory_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. Every n-gram of ``window`` words in an item is a
    search pattern, and shorter items are matched in full. A word covered by any match is a hit. A
    document is contaminated if it has at least one hit and at least ``min_hit_ratio`` of its words
    are hits. ``item_ids`` lists the matched items as sorted strings, and ``spans`` gives the
    matched passages as code point offsets.

    Null or empty texts have no words, in either input. An item with a null id produces hits but is
    not listed, and duplicate ids are listed once. An empty benchmark produces no hits. Documents
    are searched independently, so null ids and duplicate rows are allowed. Existing columns with
    the output names are replaced. Very long texts are not split, and need about twenty times their
    size in memory.

    Each worker caches up to ``memory_bytes`` of the benchmark's lookup tables, which are about four
    times the size of its text. A larger benchmark gives the same result, but some blocks have to be
    reloaded.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    files = _write_blocks(benchmark, window, block_bytes)

    def build_matcher(folder: str) -> WuManber:
        def load_block(index: int) -> PatternBlock:
            return _read_block(folder, files.names[index])

        return WuManber(load_block, len(files.names), files.n_words, memory_bytes)

    get_matcher = frames.cache_per_worker(
        docs.sparkSession, build_matcher, files.folder
    )

    @F.arrow_udf(
        f"n_words long, n_hit long, item_ids array<string>, spans {words.SPANS_TYPE}"
    )
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in words.text_chunks(batches, _CHUNK_BYTES):
            yield _find_matches(Words.split(texts, ALPHANUMERIC), get_matcher())

    meets_threshold = (
        F.col("n_hit") * min_hit_ratio.denominator
        >= F.col("n_words") * min_hit_ratio.numerator
    )
    result_df = frames.with_fields(docs, search("text"), _RESULT_FIELDS)
    return result_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _read_block(folder: str, name: str) -> PatternBlock:
    fs, path = workspace.resolve_file_system(folder)
    with pq.ParquetFile(f"{path}/{name}", filesystem=fs) as file:
        return PatternBlock.from_row(file.read(use_threads=False))


def _find_matches(text: Words, matcher: WuManber) -> pa.StructArray:
    hit_mask, matches = matcher.search(text)
    matches = matches.drop_null().sort_by([("row", "ascending"), ("item", "ascending")])
    item_offsets = np.searchsorted(
        matches["row"].to_numpy(), np.arange(len(text.offsets))
    )
    n_hit = np.diff(ragged.lengths_to_offsets(hit_mask)[text.offsets])
    item_ids = ragged.as_lists(item_offsets, matches["item"].combine_chunks())
    return pa.StructArray.from_arrays(
        [np.diff(text.offsets), n_hit, item_ids, text.spans(hit_mask)], _RESULT_FIELDS
    )


def _write_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> _BlockFiles:
    """Write one Parquet file per pattern block, splitting long items into overlapping parts."""
    spark = benchmark.sparkSession
    item_parts = frames.let(
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        lambda tokens: F.transform(
            F.sequence(
                F.lit(1),
                F.greatest(F.size(tokens) - window + 1, F.lit(1)),
                F.lit(_WINDOWS_PER_PART),
            ),
            lambda start: F.array_join(
                F.slice(tokens, start, _WINDOWS_PER_PART + window - 1), " "
            ),
        ),
    )
    item_id = F.col("item_id").cast("string").alias("item_id")
    parts_df = benchmark.select(item_id, F.explode(item_parts).alias("part")).filter(
        "part != ''"
    )
    sizes = F.octet_length("part") + 1, F.size(F.split("part", " "))
    n_bytes, n_words = (
        total or 1 for total in parts_df.agg(*map(F.sum, sizes)).first()
    )
    block_id = F.pmod(
        F.xxhash64("item_id", "part"), F.lit(math.ceil(n_bytes / block_bytes))
    )

    def build_block(items: pa.Table) -> pa.Table:
        item_ids, texts = (items[name].combine_chunks() for name in ("item_id", "part"))
        return PatternBlock.build(item_ids, texts, window).to_row()

    folder = workspace.new_folder_path(spark, "benchmark-blocks")
    assigned_df = parts_df.distinct().withColumn("block", block_id)
    blocks_df = assigned_df.groupBy("block").applyInArrow(
        build_block, wu_manber.BLOCK_SCHEMA
    )
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(folder)
    # Spark may also write an empty file, so take the file names from the rows' metadata.
    files_df = (
        spark.read.schema(blocks_df.schema)
        .parquet(folder)
        .select("_metadata.file_name")
    )
    file_names = sorted(row.file_name for row in files_df.collect())
    return _BlockFiles(workspace.qualify_uri(spark, folder), file_names, n_words)
