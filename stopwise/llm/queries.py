"""Jobs that run the corpus operators on a directory of tables such as ``documents`` and ``benchmark``.

Large outputs such as ids and texts are reported as digests, which can be compared across runs.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm import (
    bpe,
    conversations,
    decontamination,
    exact_dedup,
    frames,
    language_model,
    lexical_search,
    licences,
    line_dedup,
    ngram_join,
    pii,
    sharding,
    token_files,
    toxicity,
)
from stopwise.sources import workspace
from stopwise.sources.tables import read_table

END_OF_DOCUMENT = 2
N_SHARDS = 40


def get_reference_sql(name: str) -> str:
    """Return a job's DuckDB reference query. Only jobs expressible in SQL have one."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.Model:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit(docs, labels.filter(~held_out()))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, then read it back and checksum each document."""
    output_dir = workspace.new_folder_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT
    )
    stored_tokens = token_files.read_tokens(spark, output_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score(docs, fit_toxicity(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        F.array_join(spans, ",").alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards of nearly equal byte size."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(frames.text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a passage matching a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email and IP addresses, card and phone numbers, and terms that could re-identify them."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in pii.DETECTORS]
    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        F.sha2(F.coalesce("sanitised", F.lit("")), 256).alias("sanitised_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return bpe.encode(read_table(spark, data_dir, "documents"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and identify the one to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are exact or near duplicates of an earlier line."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document contains or declares, and their most restrictive terms."""
    scan_results = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn("licences", F.array_join("licences", ","))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their five-word shingles."""
    return ngram_join.cluster_documents(read_table(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.fit(docs.filter(~is_held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make its roles alternate."""
    return conversations.report(
        conversations.compute_edit_script(read_table(spark, data_dir, "conversations"))
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 20 documents for each benchmark item by BM25 score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(lexical_search.build_index(docs), benchmark)


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
