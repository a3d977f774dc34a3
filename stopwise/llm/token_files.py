"""Store a corpus as one token id stream in binary files of patched frame-of-reference (PFOR) blocks.

File layout (little-endian):

    data: the token id blocks (see ``pfor``)
    index: the start offset of each block and the end offset of the last, as u64
    document records: doc_id i64, has_id u8 and token count u32
    footer: block count u64, document count u64 and the magic bytes ``PFORIDS1``

``manifest.json`` lists the files in stream order and is written last. Each task attempt uses
unique file names, so partial files left by a lost executor never appear in the manifest.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stopwise.llm import frames, pfor, pieces, ragged, words
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FOOTER_DTYPE = np.dtype([("n_blocks", "<u8"), ("n_documents", "<u8"), ("magic", "S8")])
_TOKENS_PER_READ = 1 << 20

EncodedChunk = tuple[np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    percentile: float = 90,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Tokenize full texts with the ``tokenizers`` library and publish the ids in ``doc_id`` order.

    ``end_id`` is appended to each document, so a null or empty text produces only that token. Null
    ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Empty
    input produces a manifest with no files. Other columns are not stored. A very long text is
    encoded in one pass, using memory proportional to its length, and is never split across files.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    get_encoder = frames.cache_per_worker(
        spark, _build_library_encoder, pieces.read_tokenizer_definition(tokenizer)
    )
    sort_keys = ["doc_id", "text_hash"]
    texts_df = docs.select(
        frames.doc_id(), "text", F.xxhash64("text").alias("text_hash")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    with workspace.new_version(spark, folder) as version_path:
        uri = workspace.qualify_uri(spark, version_path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = workspace.resolve_file_system(uri)
            chunks = _encode_batches(batches, get_encoder(), end_id)
            for file_idx, first_chunk in enumerate(chunks):
                name = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex}.pfor"
                fs.create_dir(path)
                with fs.open_output_stream(f"{path}/{name}") as file:
                    remaining = itertools.chain([first_chunk], chunks)
                    n_tokens = _write_file(file, remaining, percentile, tokens_per_file)
                yield pa.record_batch({"name": [name], "n_tokens": [n_tokens]})

        files = sorted(
            sorted_df.mapInArrow(
                write_partition, "name string, n_tokens long"
            ).collect()
        )
        manifest = {"end_id": end_id, "files": [file.asDict() for file in files]}
        workspace.write_json(spark, f"{version_path}/manifest.json", manifest)


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """
    version_path = workspace.latest_version_path(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"no token files are published in {folder}")
    uri = workspace.qualify_uri(spark, version_path)
    files = workspace.read_json(spark, f"{version_path}/manifest.json")["files"]
    starts = itertools.accumulate((file["n_tokens"] for file in files), initial=0)
    file_entries = [
        (file_idx, file["name"], next(starts)) for file_idx, file in enumerate(files)
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = workspace.resolve_file_system(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['name']}") as file:
                yield from TokenFile(file).batches(entry["start"], as_bytes)

    ids_type = "binary" if as_bytes else "array<int>"
    return (
        from_rows(spark, file_entries, "number int, name string, start long")
        .repartitionById(max(len(file_entries), 1), "number")
        .mapInArrow(
            read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )
    )


class TokenFile:
    """Random-access reader for one token file. Reads only the blocks containing the requested ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(footer_offset, FOOTER_DTYPE, 1)[0])["magic"]
            != MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks = int(footer["n_blocks"])
        n_documents = int(footer["n_documents"])
        documents_offset = footer_offset - n_documents * DOCUMENT_DTYPE.itemsize
        self.documents = self._read(documents_offset, DOCUMENT_DTYPE, n_documents)
        self._block_starts = self._read(
            documents_offset - 8 * (n_blocks + 1), "<i8", n_blocks + 1
        )

    def _read(self, offset: int, dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, relative to this file."""
        first_block, skip = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = self._read(bounds[0], "u1", bounds[-1] - bounds[0])
        return pfor.decode(data, bounds[:-1] - bounds[0])[skip : skip + stop - start]

    def batches(self, file_start: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
        offsets = ragged.lengths_to_offsets(self.documents["n_tokens"])
        for doc_slice in ragged.bounded_slices(np.diff(offsets), _TOKENS_PER_READ):
            documents = self.documents[doc_slice]
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            ids = self.ids(bounds[0], bounds[-1])
            relative_offsets = bounds - bounds[0]
            if as_bytes:
                ids_column = ragged.as_binary(4 * relative_offsets, ids)
            else:
                ids_column = ragged.as_lists(relative_offsets, ids.astype(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": file_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids_column,
                }
            )


def _build_library_encoder(definition: str) -> pieces.PieceEncoder:
    def encode(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
        # Encode one text per call so that the library uses only this task's core.
        id_lists = (
            tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids
            for t in texts
        )
        return np.fromiter(itertools.chain.from_iterable(id_lists), np.int32)

    vocabulary = pieces.Vocabulary(definition)
    text_tokenizer = Tokenizer.from_str(definition)
    text_tokenizer.no_truncation()
    text_tokenizer.no_padding()
    # The pre-tokenizer regex takes half the library's time; skip it if no merge crosses a word boundary.
    word_tokenizer = Tokenizer(text_tokenizer.model)
    word_tokenizer.pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=vocabulary.joins_words()
    )
    return pieces.PieceEncoder(
        vocabulary, partial(encode, text_tokenizer), partial(encode, word_tokenizer)
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: pieces.PieceEncoder, end_id: int
) -> Iterator[EncodedChunk]:
    """Yield the document records and concatenated token ids for each chunk of documents."""
    for batch in batches:
        for doc_slice in words.text_slices(batch["text"], pieces.CHUNK_BYTES):
            offsets, ids = ragged.from_lists(encoder(batch["text"][doc_slice]))
            documents = np.zeros(len(offsets) - 1, DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"][doc_slice].fill_null(0)
            documents["has_id"] = batch["doc_id"][doc_slice].is_valid()
            documents["n_tokens"] = np.diff(offsets) + 1
            yield documents, np.insert(ids.to_numpy(), offsets[1:], end_id)


def _write_file(
    file: pa.NativeFile,
    chunks: Iterator[EncodedChunk],
    percentile: float,
    target_tokens: int,
) -> int:
    """Write chunks until ``target_tokens`` is reached or the input ends, and return the token count."""
    block_starts, records, n_tokens = [], [], 0

    def write_blocks(ids: np.ndarray) -> None:
        data, starts = pfor.encode(ids, percentile)
        block_starts.append(file.tell() + starts)
        file.write(data)

    buffer = np.zeros(0, np.int32)
    for documents, ids in chunks:
        records.append(documents)
        n_tokens += len(ids)
        buffer = np.append(buffer, ids)
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if n_tokens >= target_tokens:
            break
    write_blocks(buffer)

    index = np.concatenate([*block_starts, [file.tell()]]).astype("<u8")
    footer = np.array((len(index) - 1, sum(map(len, records)), MAGIC), FOOTER_DTYPE)
    for section in (index, *records, footer):
        file.write(section.tobytes())
    return n_tokens
