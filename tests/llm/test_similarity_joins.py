import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopwise.llm import (
    components,
    frames,
    line_dedup,
    line_filters,
    ngram_join,
    queries,
    tiles,
)
from stopwise.sources.tables import from_rows, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    whitespace_tokenize,
    make_near_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def meets_jaccard_threshold(a, b, threshold):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= round(100 * threshold) * (
        len(a) + len(b) - overlap
    )


def shingles(text):
    words = whitespace_tokenize(text)
    return frozenset(
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
    ) - {""}


def reference_components(rows, threshold=0.8):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        if component[a] != component[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if c == high else c for doc_id, c in component.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component[doc_id])
        for doc_id in shingle_sets
    ]


def reference_line_dedup(rows, threshold=0.8):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, tokens in enumerate(
            frozenset(whitespace_tokenize(line)) for line in lines
        ):
            if any(meets_jaccard_threshold(tokens, other, threshold) for other in seen):
                removed.append(line_no)
            seen.add(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduped_text, len(lines), removed


def assert_components_match_reference(spark, texts, threshold=0.8):
    rows = list(enumerate(texts))
    result = ngram_join.cluster_documents(
        documents(spark, rows), threshold=threshold
    ).collect()
    assert sorted_rows(result) == sorted_rows(reference_components(rows, threshold))


def assert_line_dedup_matches_reference(spark, rows, threshold=0.8):
    result = line_dedup.remove_repeated_lines(documents(spark, rows), threshold)
    result = result.select("doc_id", "text", "n_lines", "removed_lines").collect()
    assert sorted_rows(result) == sorted_rows(reference_line_dedup(rows, threshold))


def group_into_documents(lines):
    return [(i - 40, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]


@pytest.fixture
def tiled(monkeypatch):
    """Record the row count of each shuffle on the tile key."""
    counts, map_groups = [], frames.map_groups

    def spy_map_groups(df, key, function, schema):
        counts.extend([df.count()] if key == "tile" else [])
        return map_groups(df, key, function, schema)

    monkeypatch.setattr(frames, "map_groups", spy_map_groups)
    return counts


def test_overlap_counts_match_matrix_product(monkeypatch):
    monkeypatch.setattr(tiles, "_PANEL_COLUMNS", 7)
    rng = np.random.default_rng(0)
    matrix = (rng.random((60, 200)) < rng.random(200) ** 3).astype(int)
    rows, columns = (np.repeat(index, 2) for index in np.nonzero(matrix))
    sizes, overlaps = tiles.overlap_counts(rows, columns, 60)
    assert (sizes == matrix.sum(axis=1)).all()
    assert (overlaps == np.tril(matrix @ matrix.T, -1)).all()


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(0).sample(range(1, 61), 60)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [(90, 80)]
    with frames.scratch_tables(spark, "test") as materialize:
        roots = components.connected_components(
            from_rows(spark, edges, "node long, parent long"), materialize
        )
        assert sorted(map(tuple, roots.collect())) == [(n, 1) for n in range(2, 61)] + [
            (90, 80)
        ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_components_match_brute_force(spark, threshold):
    assert_components_match_reference(
        spark, make_near_duplicates(1, 70, (1, 7), (1, 120)), threshold
    )


def test_components_match_brute_force_when_blocks_span_many_strips(spark, monkeypatch):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 8)
    assert_components_match_reference(
        spark, make_near_duplicates(2, 3, (60, 80), (25, 45), most_edits=4)
    )


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_tile_shuffle_scales_linearly_for_templated_documents(
    spark, monkeypatch, tiled, with_bare_template
):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 32)
    template = " ".join(f"t{n}" for n in range(89))
    shuffle_totals = []
    for n_docs in (1000, 2000):
        # Similarity is 0.74 between documents but 0.85 with the template. Some also get a near-duplicate.
        texts = [
            template + "".join(f" d{n}w{i}" for i in range(15)) for n in range(n_docs)
        ]
        texts += [f"{text} more" for text in texts[::10]] + [
            template
        ] * with_bare_template
        result = ngram_join.cluster_documents(documents(spark, list(enumerate(texts))))
        expected = (
            [*range(n_docs), *range(0, n_docs, 10)]
            if not with_bare_template
            else [0] * len(texts)
        )
        assert [
            row.component_id for row in result.orderBy("doc_id").collect()
        ] == expected
        shuffle_totals.append(sum(tiled) - sum(shuffle_totals))
    assert shuffle_totals[1] <= 2.1 * shuffle_totals[0] <= 2.1 * 6 * 1100


def test_components_match_brute_force_for_templated_documents_of_varying_length(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 8)
    rng = random.Random(2)
    template = [f"t{n}" for n in range(200)]
    texts = []
    for n in range(250):
        start, n_unique = rng.randrange(60), rng.choice([0, *range(8, 30)])
        unique_words = [f"d{n}w{i}" for i in range(n_unique)]
        texts.append(
            " ".join(template[start : start + rng.randint(60, 140)] + unique_words)
        )
    assert_components_match_reference(spark, texts)


@pytest.mark.parametrize("limit", [ngram_join.MAX_BROADCAST_KEYS, 0])
def test_drops_near_duplicates_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(ngram_join, "MAX_BROADCAST_KEYS", limit)
    deduped_df = ngram_join.drop_near_duplicates(
        documents(spark, [(2, "a b"), (1, "A b"), (3, "c")])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [
        " ".join(words),
        " ".join(words[:12]).upper(),
        " ".join(words[3:]),
        "a b",
        "A\tB\n",
    ]
    result = ngram_join.cluster_documents(
        documents(spark, list(enumerate(texts)))
    ).collect()
    assert sorted(map(tuple, result)) == [
        (0, 10, 0),
        (1, 8, 0),
        (2, 7, 2),
        (3, 1, 3),
        (4, 1, 3),
    ]


def test_ngram_join_handles_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (6, "same id but another text"),
        (7, "a row that has no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    max_id = 2**63 - 2
    assert sorted_rows(ngram_join.cluster_documents(docs).collect()) == sorted_rows(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (4, 1, 4),
            (5, 1, 5),
            (5, 1, 5),
            (6, 1, 5),
        ]
        + [
            (7, 2, 7),
            (None, 2, None),
            (None, 0, None),
            (-7, 1, -7),
            (max_id, 3, max_id),
        ]
    )
    assert ngram_join.cluster_documents(docs.limit(0)).count() == 0


def test_id_with_multiple_texts_merges_their_components(spark):
    rows = [
        (1, "first"),
        (2, "second"),
        (5, "first"),
        (5, "second"),
        (5, "third"),
        (8, "third"),
    ]
    result = ngram_join.cluster_documents(
        documents(spark, [*rows, (9, "alone")])
    ).collect()
    assert sorted(map(tuple, result)) == [(doc_id, 1, 1) for doc_id, _ in rows] + [
        (9, 1, 9)
    ]


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 8)
    texts = make_near_duplicates(6, 30, (1, 5), (1, 90)) + make_near_duplicates(
        7, 2, (40, 50), (40, 60)
    )
    rows = [*enumerate(texts, 10), *EDGE_CASE_ROWS]
    canonical_ids = {}
    for doc_id, text in sorted(
        row for row in rows if row[0] is not None and shingles(row[1])
    ):
        canonical_ids.setdefault(shingles(text), doc_id)

    result = ngram_join.find_similar_pairs(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_pairs = [
        pair
        for pair in itertools.combinations(canonical_ids, 2)
        if meets_jaccard_threshold(*pair, 0.8)
    ]
    assert len(expected_pairs) > 30
    assert sorted_rows(result.pairs.collect()) == sorted_rows(
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in expected_pairs
    )
    assert sorted_rows(result.members.collect()) == sorted_rows(
        (doc_id, None if doc_id is None else canonical_ids.get(shingles(text)))
        for doc_id, text in rows
    )


def test_empty_input_has_no_pairs_or_members(spark):
    assert [
        df.count() for df in ngram_join.find_similar_pairs(documents(spark, []))
    ] == [0, 0]


@pytest.mark.parametrize("threshold", [0.8, 0.45, 1.0])
def test_removed_lines_match_brute_force(spark, threshold):
    lines = make_near_duplicates(3, 90, (1, 6), (1, 30)) + make_near_duplicates(
        4, 20, (1, 5), (30, 400), 3000, 60
    )
    assert_line_dedup_matches_reference(spark, group_into_documents(lines), threshold)


@pytest.mark.parametrize("strip_postings", [line_dedup.STRIP_POSTINGS, 20])
def test_line_dedup_handles_large_near_duplicate_groups(
    spark, monkeypatch, strip_postings
):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 8)
    monkeypatch.setattr(line_dedup, "STRIP_POSTINGS", strip_postings)
    assert_line_dedup_matches_reference(
        spark,
        group_into_documents(
            make_near_duplicates(5, 3, (120, 150), (10, 30), most_edits=5)
        ),
    )


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_line_dedup_handles_clusters_and_singletons_in_long_posting_lists(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(tiles, "STRIP_ROWS", 8)
    monkeypatch.setattr(line_dedup, "STRIP_POSTINGS", 40)
    monkeypatch.setattr(line_filters, "_SMALLEST_CROWD", 4)
    monkeypatch.setattr(line_filters, "_PAIRS_AT_ONCE", 50)
    lines = make_near_duplicates(
        8, 2, (150, 160), (12, 25), 60, 6
    ) + make_near_duplicates(9, 300, (1, 3), (2, 40), 60)
    assert_line_dedup_matches_reference(
        spark,
        group_into_documents(random.Random(0).sample(lines, len(lines))),
        threshold,
    )


@pytest.mark.parametrize(
    "bare_template", [[], [(-1, "posted by in the general forum as message")]]
)
def test_templated_lines_are_filtered_with_linear_shuffle_size(
    spark, monkeypatch, tiled, bare_template
):
    monkeypatch.setattr(line_dedup, "STRIP_POSTINGS", 500)
    line = F.format_string(
        "posted by user%d in the general forum as message m%d", "id", "id"
    )
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), line.alias("text"))
    result = line_dedup.remove_repeated_lines(
        docs.union(documents(spark, bare_template))
    )
    assert result.filter("size(removed_lines) > 0").count() == 20_000 * len(
        bare_template
    )
    assert sum(tiled) <= (6 if bare_template else 1.01) * 20_000


def test_line_is_removed_even_if_its_earlier_match_was_removed(spark):
    lines = ["a b c d", "", "a b c d e", " ", "A b c d e f", "d c b a a"]
    result = line_dedup.remove_repeated_lines(
        documents(spark, [(1, "\n".join(lines))])
    ).first()
    assert (result.text, result.removed_lines) == ("a b c d\n\n ", [2, 4, 5])


def test_line_dedup_handles_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (6, "One\nnew"),
        (7, "a row that has no id"),
        (8, "again\n" * 50_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = (
        line_dedup.remove_repeated_lines(docs)
        .select("doc_id", "text", "row_key")
        .collect()
    )
    changed_texts = {rows[7]: "", rows[-3]: "new", rows[-1]: "again\n"}
    assert sorted_rows(result) == sorted_rows(
        (r[0], changed_texts.get(r, r[1]), "extra") for r in rows
    )
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_matches_reference_on_sample_corpus(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    result = (
        queries.repeated_lines(spark, tiny_dir)
        .select("doc_id", "text", "n_removed")
        .collect()
    )
    expected = [
        (doc_id, text, len(removed))
        for doc_id, text, _, removed in reference_line_dedup(rows)
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_ngram_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, queries.near_copies, small_dir)
