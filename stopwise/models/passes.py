"""Iterative passes over cached blocks, with partial aggregates reduced by key on the executors.

Learners need two things that ``Blocks.total`` does not provide: a small amount of per-row state,
such as margins or tree node assignments, and support for histograms or matrices too large to collect.
The rows are therefore cached once and never modified, the state is a second RDD zipped with them, and
partial aggregates are shuffled to one reducer per key. Only the reducer's result reaches the driver.

Many fits share each pass. They are split into groups called lanes, and each task processes one lane
of one partition, so a table with few partitions still uses all cores.

A fit runs thousands of sequential passes, so the overhead between them must be low. Each pass reads
its requests from its own directory, which allows it to be planned while the previous pass is running.
State carried over to the next pass is written there too, so it survives executor loss.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections import ChainMap, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache
from typing import Any, NamedTuple, Protocol

from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import SparkSession

from stopwise.models.blocks import Block, broadcast_with_code, reduce_worker_latency
from stopwise.sources import workspace

STEPS_PER_CHECKPOINT = 10
# Maximum number of partial aggregates a task buffers per key before merging them.
_FAN_IN = 8

# Maps each key to its request. Requests, states, aggregates and results hold plain values and arrays.
LaneRequests = Mapping[int, Any]


class Work(Protocol):
    """Executor-side operations that a learner implements."""

    def advance(self, requests: LaneRequests, block: Block, state: dict) -> dict:
        """Return the block's next state, if the learner is stateful. The initial state is empty."""

    def count(
        self, requests: LaneRequests, block: Block, state: dict
    ) -> Iterator[tuple[int, Any]]:
        """Yield the block's partial aggregate for each key."""

    def merge(self, partials: list) -> Any:
        """Merge several partial aggregates for one key."""

    def choose(self, order: Any, partials: list, carried_state: Any) -> tuple[Any, Any]:
        """Reduce all partial aggregates for the request ``order`` to (result, state for the next pass)."""


def serialize_unbatched(rdd: RDD) -> RDD:
    """Pickle each element individually, so Spark can zip the RDD without deserializing it."""
    return rdd._reserialize(CPickleSerializer())


def shuffle_by_key(partials: RDD, n_partitions: int) -> RDD:
    """Partition (integer key, partial aggregate) pairs so that each key is reduced by a single task.

    The values are already pickled. Spark would wrap those bytes with Kryo and reinitialize Kryo in
    every task for every output partition, which takes longer than the transfer. The Java serializer
    has no such setup cost.
    """
    shuffled = partials.partitionBy(n_partitions, int)
    java_serializer = partials.context._jsc.env().closureSerializer()
    shuffled._jrdd.rdd().dependencies().head().rdd().setSerializer(java_serializer)
    return shuffled


def get_lane_count(rows: RDD) -> int:
    """Return the number of lanes needed to give every core a task."""
    return math.ceil(rows.context.defaultParallelism / rows.getNumPartitions())


class _PlannedPass(NamedTuple):
    """A planned pass: its directory, shuffled aggregates (``sums``) and results (``answers``)."""

    folder: str
    sums: RDD
    answers: RDD


class Passes:
    """Runs ``work`` on cached rows stored with ``serialize_unbatched``, given one request map per lane.

    Lost state is recomputed from the last checkpoint, which contains only state and no features.
    Cached state, checkpoints and shuffle files are released as soon as they are no longer needed.
    """

    def __init__(
        self, spark: SparkSession, rows: RDD, work: Work, n_lanes: int
    ) -> None:
        self._spark, self.n_lanes = spark, n_lanes
        self.n_tasks = n_lanes * rows.getNumPartitions()
        self._rows = spark.sparkContext.union([rows] * n_lanes)
        self.state: RDD | None = None
        self._zipped = self._rows.map(lambda block: (block, {}))
        self._n_steps = 0
        self._carried: dict[int, str] = {}
        self._planned: Future[_PlannedPass] | None = None

        self._held = ExitStack()
        self._since_checkpoint = ExitStack()
        self._outdated = ExitStack()
        self._tasks = broadcast_with_code(
            spark, _PassWorker(work, rows.getNumPartitions())
        )
        self._held.callback(self._tasks.destroy)
        folder = self._held.enter_context(workspace.scratch_folder(spark, "passes"))
        self._folder = workspace.qualify_uri(spark, folder)
        self._helper = self._held.enter_context(ThreadPoolExecutor(1))
        self._tidied = self._helper.submit(lambda: None)

    def __enter__(self) -> Passes:
        return self

    def __exit__(self, *_: object) -> None:
        with self._held, self._since_checkpoint, self._outdated:
            self._retire_state()
            self._tidied.result()

    def advance(self, requests: Sequence[LaneRequests]) -> None:
        """Update the state RDD lazily. The next pass materializes it."""
        self._retire_state()
        worker_bc = self._tasks
        requests_bc = self._spark.sparkContext.broadcast(requests)
        states = self._zipped.mapPartitionsWithIndex(
            lambda index, pairs: worker_bc.value.advance(
                requests_bc.value, index, pairs
            )
        )
        self.state = serialize_unbatched(states).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._zipped, self._n_steps, self._planned = (
            self._rows.zip(self.state),
            self._n_steps + 1,
            None,
        )
        if self._n_steps % STEPS_PER_CHECKPOINT == 0:
            self._outdated.enter_context(self._since_checkpoint.pop_all())
            checkpoint = workspace.scratch_checkpoint(self._spark, self.state)
            self._since_checkpoint.enter_context(checkpoint)
        self._since_checkpoint.callback(requests_bc.destroy)

    def reduce(
        self, requests: Sequence[LaneRequests], carry: bool = False
    ) -> dict[int, Any]:
        """Run one pass and return each key's result. Keys should be numbered from 0 with few gaps.

        If ``carry`` is set, each key receives the state it saved in the previous pass.
        """
        n_reducers = min(self.n_tasks, sum(map(len, requests)))
        current_pass = (
            self._planned.result()
            if self._planned
            else self._plan(self._zipped, n_reducers)
        )
        _write_pickle(
            f"{current_pass.folder}/orders", (requests, self._carried if carry else {})
        )
        self._planned = (
            self._helper.submit(self._plan, self._zipped, n_reducers) if carry else None
        )
        results = current_pass.answers.collect()

        self._tidied.result()
        self._tidied = self._helper.submit(self._outdated.pop_all().close)
        self._outdated.callback(_release_pass, current_pass)
        self._carried = {key: state_file for key, _, state_file in results}
        return {key: result for key, result, _ in results}

    def _plan(self, pairs: RDD, n_reducers: int) -> _PlannedPass:
        worker_bc = self._tasks
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        fs, path = workspace.resolve_file_system(folder)
        fs.create_dir(path)
        partials = pairs.mapPartitionsWithIndex(
            lambda i, partition: worker_bc.value.count(folder, i, partition)
        )
        shuffled = shuffle_by_key(partials, n_reducers)
        results = shuffled.mapPartitions(
            lambda records: worker_bc.value.choose(folder, records)
        )
        # Force the JVM-side RDD to be built now rather than when the pass runs.
        results.id()
        return _PlannedPass(folder, shuffled, results)

    def _retire_state(self) -> None:
        if self.state is not None:
            self._outdated.callback(self.state.unpersist)


def _release_pass(done: _PlannedPass) -> None:
    done.sums.cleanShuffleDependencies()
    fs, path = workspace.resolve_file_system(done.folder)
    fs.delete_dir(path)


def _write_pickle(uri: str, value: object) -> None:
    fs, path = workspace.resolve_file_system(uri)
    with fs.open_output_stream(path) as file:
        file.write(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))


def _read(uri: str) -> Any:
    fs, path = workspace.resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        return pickle.loads(file.read())


@dataclass(frozen=True)
class _PassWorker:
    """Executor-side counterpart of ``Passes``."""

    work: Work
    n_partitions: int

    def advance(
        self, requests: Sequence[LaneRequests], index: int, pairs: Iterable
    ) -> Iterator[dict]:
        reduce_worker_latency()
        return (
            self.work.advance(requests[index // self.n_partitions], *pair)
            for pair in pairs
        )

    def count(self, folder: str, index: int, pairs: Iterable) -> Iterator[tuple]:
        lane_requests = _read(f"{folder}/orders")[0][index // self.n_partitions]
        partials_by_key = self._gather(
            record for pair in pairs for record in self.work.count(lane_requests, *pair)
        )
        while partials_by_key:
            key, partials = partials_by_key.popitem()
            yield key, partials[0] if len(partials) == 1 else self.work.merge(partials)

    def choose(
        self, folder: str, records: Iterable[tuple]
    ) -> list[tuple[int, Any, str]]:
        """Return (key, result, state file) for each key. Each task attempt uses a separate file."""
        partials_by_key, (requests, prev_files), read_cached = (
            self._gather(records),
            _read(f"{folder}/orders"),
            cache(_read),
        )
        requests_by_key = ChainMap(*requests)
        state_file = f"{folder}/{uuid.uuid4().hex}"
        results = []
        next_states = {}
        for key in list(partials_by_key):
            carried_state = (
                read_cached(prev_files[key]).pop(key) if key in prev_files else None
            )
            result, next_states[key] = self.work.choose(
                requests_by_key[key], partials_by_key.pop(key), carried_state
            )
            results.append((key, result, state_file))
        if any(next_states.values()):
            _write_pickle(state_file, next_states)
        return results

    def _gather(self, records: Iterable[tuple]) -> dict[int, list]:
        reduce_worker_latency()
        partials_by_key = defaultdict(list)
        for key, partial in records:
            if len(partials_by_key[key]) == _FAN_IN:
                partials_by_key[key] = [self.work.merge(partials_by_key[key])]
            partials_by_key[key].append(partial)
        return partials_by_key
