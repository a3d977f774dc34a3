"""Tree ensembles stored as a Parquet table of nodes, which scoring tasks stream one file at a time.

Files are written and read with pyarrow, so the folder must be on a file system that pyarrow supports.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.models.blocks import (
    INPUT_COLUMNS,
    Block,
    as_block,
    scored_schema,
    select_rows,
    with_scores,
)
from stopwise.models.slots import SlotLayout
from stopwise.sources import workspace

# Maximum nodes per file, and therefore in a task's memory, unless a single tree set is larger.
NODES_AT_ONCE = 500_000
# Rows a task buffers before each scan of the node files, to amortize the cost of reading them.
_ROWS_PER_BATCH = 30_000


@dataclass(frozen=True)
class Ensemble:
    """A sequence of tree sets, such as boosting rounds. ``files`` lists each file's node counts per set."""

    spark: SparkSession
    folder: str
    layout: SlotLayout
    files: Sequence[Sequence[int]]

    def __len__(self) -> int:
        return sum(map(len, self.files))

    @property
    def nodes(self) -> DataFrame:
        """All nodes, keyed by ``set_no`` and ``node``."""
        return self.spark.read.parquet(self.folder).filter(F.col("set_no") < len(self))

    def __iter__(self) -> Iterator[Block]:
        """Iterate over the tree sets, each as one array per column."""
        return _read_tree_sets(
            workspace.qualify_uri(self.spark, self.folder), self.files, None
        )

    def score(
        self,
        encoded_df: DataFrame,
        columns: Sequence[str],
        score_tree_set: Callable[[Block, np.ndarray], np.ndarray],
        finalize: Callable[[np.ndarray], Block],
        schema: str,
    ) -> DataFrame:
        """Score rows by summing ``score_tree_set(nodes, slots)`` over all sets and applying ``finalize``.

        ``columns`` lists the node columns to load in addition to ``left`` and ``split``. Scoring is a
        single lazy scan of the rows, with no shuffle or write, regardless of the number of trees.
        """
        uri = workspace.qualify_uri(self.spark, self.folder)
        layout = self.layout
        files = self.files

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_group in _group_batches(batches):
                batch_slots = [
                    layout.slots(as_block(batch.select(INPUT_COLUMNS)))
                    for batch in batch_group
                ]
                sums = [0] * len(batch_group)
                for nodes in _read_tree_sets(uri, files, ["left", "split", *columns]):
                    sums = [
                        total + score_tree_set(nodes, slots)
                        for total, slots in zip(sums, batch_slots)
                    ]
                yield from map(with_scores, batch_group, map(finalize, sums))

        return encoded_df.mapInArrow(score_partition, scored_schema(encoded_df, schema))

    def save(self, folder: str) -> None:
        workspace.copy(self.spark, self.folder, f"{folder}/nodes")
        metadata = {"layout": self.layout.document, "files": self.files}
        workspace.write_json(self.spark, f"{folder}/ensemble.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ensemble:
        metadata = workspace.read_json(spark, f"{folder}/ensemble.json")
        return cls(
            spark,
            f"{folder}/nodes",
            SlotLayout(**metadata["layout"]),
            metadata["files"],
        )


def _file(folder: str, file_index: int) -> str:
    return f"{folder}/part-{file_index:05d}.parquet"


def _read_tree_sets(
    uri: str, files: Sequence[Sequence[int]], columns: list[str] | None
) -> Iterator[Block]:
    fs, folder = workspace.resolve_file_system(uri)
    for file_index, sizes in enumerate(files):
        with pq.ParquetFile(_file(folder, file_index), filesystem=fs) as file:
            nodes = as_block(file.read(columns, use_threads=False))
        yield from (
            select_rows(nodes, slice(*bounds))
            for bounds in pairwise(accumulate(sizes, initial=0))
        )


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


class EnsembleWriter:
    """Buffers tree sets during training and flushes them to a new folder to bound memory use."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._files: list[list[int]] = []
        self._waiting: list[np.ndarray] = []

    def append(self, nodes: np.ndarray) -> None:
        if sum(map(len, self._waiting)) + len(nodes) > NODES_AT_ONCE:
            self._flush()
        self._waiting.append(nodes)

    def finish(self, layout: SlotLayout, max_sets: int | None = None) -> Ensemble:
        """Flush the buffer and return the ensemble, truncated to the first ``max_sets`` tree sets if given."""
        self._flush()
        files = self._files
        if max_sets is not None:
            offsets = accumulate(map(len, files), initial=0)
            files = [
                sizes[: max_sets - offset]
                for sizes, offset in zip(files, offsets)
                if offset < max_sets
            ]
        return Ensemble(self._spark, self._folder, layout, files)

    def _flush(self) -> None:
        if not self._waiting:
            return
        sizes = list(map(len, self._waiting))
        nodes = np.concatenate(self._waiting)
        key_columns = {
            "set_no": sum(map(len, self._files))
            + np.arange(len(sizes), dtype=np.int32).repeat(sizes),
            "node": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
        }
        table = pa.table(
            key_columns | {name: nodes[name] for name in nodes.dtype.names}
        )
        fs, folder = workspace.resolve_file_system(
            workspace.qualify_uri(self._spark, self._folder)
        )
        fs.create_dir(folder)
        pq.write_table(
            table, _file(folder, len(self._files)), filesystem=fs, use_dictionary=False
        )
        self._files.append(sizes)
        self._waiting = []
