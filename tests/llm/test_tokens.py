import hashlib
import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopwise.llm import bpe, pfor, pieces, queries, token_files
from stopwise.sources.tables import from_rows, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *[" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "　", "\x85", "\x1c"],
    *[
        "'s",
        "'",
        "ll",
        "a",
        "the",
        "ing",
        "Ü",
        "é",
        "12",
        "٣",
        "!",
        "...",
        "😀",
        "中文",
        "\x00",
    ],
    *["<|endoftext|>", "<|", "<", "\U000323b0", "࢏", "﻿", "aaaaaaa", "=" * 70],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(pieces.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    vocabulary = pieces.Vocabulary(pieces.read_tokenizer_definition(None))
    return pieces.PieceEncoder(vocabulary, bpe.RankArrays(vocabulary).encode)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS | st.none(), max_size=6))
def test_rank_arrays_match_reference_tokenizer(library, encoder, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


@pytest.mark.parametrize("length", [127, 128, 129, 5000])
def test_long_words_match_reference_tokenizer(library, encoder, length):
    rng = random.Random(length)
    texts = [
        "a" * length,
        "".join(rng.choices("etaoinsh", k=length)),
        " " * length,
        "7" * length,
    ]
    assert encoder(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 200)
    for start in range(0, 300, 40):
        text = " ".join(f"word{n}" for n in range(start, start + 90))
        assert encoder(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(pieces.read_tokenizer_definition(None)) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="plain byte-level"):
        pieces.read_tokenizer_definition(str(tmp_path / "lower.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_bpe_round_trips_edge_case_rows(spark, library, rows):
    result = bpe.decode(bpe.encode(with_conflicting_columns(documents(spark, rows))))
    expected = [
        (doc_id, reference_token_ids(library, text), text or "", "extra")
        for doc_id, text in rows
    ]
    assert sorted_rows(
        result.select("doc_id", "ids", "decoded", "key").collect()
    ) == sorted_rows(expected)


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library):
    partial_emoji_ids = reference_token_ids(library, "😀")[:1]
    id_lists = [partial_emoji_ids + [64], [64, 99_999, 65], [50256]]
    df = from_rows(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(df).collect()] == [*expected, "", "a"]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=400),
    percentile=st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_values(values, percentile):
    data, offsets = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(data, offsets)[: len(values)].tolist() == values


@pytest.mark.parametrize("width", range(33))
def test_pfor_packs_every_bit_width_without_padding(width):
    values = np.random.default_rng(width).integers(0, 2**width, 128)
    values[:2] = 0, 2**width - 1
    data, offsets = pfor.encode(values, 100)
    assert len(data) == pfor.HEADER_DTYPE.itemsize + 16 * width
    assert (pfor.decode(data, offsets) == values).all()


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 50_000 + np.arange(128) % 8
    values[[5, 77]] = 90_000
    data, _ = pfor.encode(values, 90)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).tolist() == [
        (50_000, 3, 2, 3)
    ]
    assert len(data) == 7 + 16 * 3 + 2 * 3


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_token_files_store_edge_case_rows_in_id_order(spark, library, tmp_path, rows):
    token_files.write_tokens(
        with_conflicting_columns(documents(spark, rows)), str(tmp_path), end_id=2
    )
    stored = token_files.read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(
        (doc_id, [*reference_token_ids(library, text), 2]) for doc_id, text in rows
    )
    doc_ids = [-np.inf if row.doc_id is None else row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids)
    assert [row.start + row.n_tokens for row in stored[:-1]] == [
        row.start for row in stored[1:]
    ]


def test_token_files_roll_over_and_support_random_access(
    spark, library, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "CHUNK_BYTES", 500)
    rows = [(n, f"document number {n} " * (n % 30)) for n in range(300)]
    token_files.write_tokens(
        documents(spark, rows), str(tmp_path), end_id=2, tokens_per_file=600
    )

    all_ids = []
    paths = sorted(Path(tmp_path).rglob("*.pfor"))
    for path in paths:
        file = token_files.TokenFile(pa.OSFile(str(path)))
        ids = file.ids(0, int(file.documents["n_tokens"].sum())).tolist()
        assert (
            file.ids(len(ids) // 3, len(ids) // 2).tolist()
            == ids[len(ids) // 3 : len(ids) // 2]
        )
        all_ids += ids
    assert len(paths) > 8
    assert all_ids == [
        i for _, text in rows for i in [*reference_token_ids(library, text), 2]
    ]
    with pytest.raises(ValueError, match="not a complete"):
        token_files.TokenFile(pa.BufferReader(paths[0].read_bytes()[:-3]))


def test_ignores_partial_files_from_failed_tasks(spark, tmp_path):
    token_files.write_tokens(documents(spark, [(1, "a b")]), str(tmp_path), end_id=2)
    path = next(Path(tmp_path).rglob("*.pfor"))
    path.with_name("00000000-000000-lost.pfor").write_bytes(path.read_bytes()[:9])
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 1


def test_tokenization_jobs_match_reference_tokenizer(spark, library, tiny_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_packed = []
    expected_round_trips = []
    start = 0
    for row in read_table(spark, tiny_dir, "documents").orderBy("doc_id").collect():
        ids = reference_token_ids(library, row.text)
        checksum = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        expected_packed.append((row.doc_id, start, len(ids) + 1, checksum))
        expected_round_trips.append(
            (row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(row.text))
        )
        start += len(ids) + 1
    assert (
        sorted(map(tuple, queries.packed_token_files(spark, tiny_dir).collect()))
        == expected_packed
    )
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, tiny_dir).collect()))
        == expected_round_trips
    )
