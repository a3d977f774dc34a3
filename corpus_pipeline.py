"""Corpus pipeline: remove toxic, duplicate and contaminated text, then tokenize the rest.

Each stage takes the session, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns.
Null and empty texts pass through every stage and produce no tokens. Rows with a null id are never
dropped as near-duplicates, identical rows are kept or dropped together, and empty input gives empty
output. Very long texts are not split, and extra columns pass through regardless of their names.

Stages that return a lazily evaluated Python transformation lower the session's Arrow batch size to
bound executor memory. ``run`` restores the setting on exit.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm import (
    bpe,
    decontamination,
    line_dedup,
    memory,
    ngram_join,
    queries,
    toxicity,
)
from stopwise.sources import workspace
from stopwise.sources.tables import read_table


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, text and a ``row`` struct of all columns, so results cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents in ``sf_dir`` and drop documents scoring 0.5 or more."""
    memory.limit_arrow_batch_size(spark)
    scored_df = toxicity.score(_wrap_rows(docs), queries.fit_toxicity(spark, sf_dir))
    return scored_df.filter("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, update ``n_chars``, and drop documents that lose all their words."""
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = line_dedup.remove_repeated_lines(wrapped_df, drop_emptied=True)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("removed_lines") > 0, length).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps the benchmark."""
    memory.limit_arrow_batch_size(spark)
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(_wrap_rows(docs), benchmark_df)
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether they decode to its text."""
    memory.limit_arrow_batch_size(spark)
    return bpe.encode(docs, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
        "ids",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared workspace.

    Each intermediate table is deleted once the next is written, so only the final output remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with memory.small_batches(spark), ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all():
                stage_dir = cleanup_stack.enter_context(
                    workspace.scratch_folder(spark, "corpus")
                )
                docs = _stored(stage(spark, docs, sf_dir), f"{stage_dir}/{name}")
        stage_dir = workspace.new_folder_path(spark, "corpus")
        return _stored(last_stage(spark, docs, sf_dir), f"{stage_dir}/{last_name}")


def _stored(docs: DataFrame, path: str) -> DataFrame:
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)
