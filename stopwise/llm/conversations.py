"""Repair the structure of conversations so that chat templates can be applied to them.

Tasks process segments of bounded size. Most conversations fit in one segment. Longer ones are split
into several, each summarised by how it transforms every cost vector. Chaining these small summaries
gives each segment its entry state and the cost vector that follows it, so it can then be traced
like any other segment. The result does not depend on the segment boundaries.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm import frames, ragged, repair_tables
from stopwise.llm.repair_tables import EditCosts, RepairTables
from stopwise.operators.joins import lookup
from stopwise.sources.workspace import checkpoint

# Target segment size in bytes. Each turn counts as its byte length plus a fixed overhead.
SEGMENT_WEIGHT = 4 << 20
_TURN_OVERHEAD_BYTES = 256
_SORT_COLUMNS = ("turn", "role", "text")
_FAULTS = ("blank", "duplicate", "truncated")
_VALID_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITESPACE = " \t\n\v\f\r"
_ROWS_PER_BATCH = 1024

_EDIT_SCRIPT_SCHEMA = """conv_id long, segment long, turn long, role string, fault string, step int, edit string,
    cost int, new_role string, text string"""
_SUMMARY_SCHEMA = "conv_id long, segment long, before array<int>, exits binary"
_REPORT_SCHEMA = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, audit string, repaired_sha256 string"""


def compute_edit_script(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Compute the minimum-cost edit script per ``conv_id`` from ``turn``, ``role`` and ``text`` rows.

    A repaired conversation is either empty or an optional system turn followed by user/assistant
    pairs; roles are matched on their first letter. Each output row is one ``edit``, ordered by
    ``segment`` and ``step``: Keep, Rerole or Delete a turn, or Insert an empty one. Ties on ``cost``
    go to the lexicographically smallest script. ``new_role`` is null for deleted turns.

    A turn's ``fault`` is the first that applies: blank; duplicate, if an earlier turn has the same
    role and text; truncated, if it does not end in one of ``.!?``, ignoring trailing whitespace.
    Blank and duplicate turns are always deleted.

    Turns are sorted by number, nulls first, then by role and text. A null role or text is treated as
    empty, repeated rows are duplicates, and rows with a null id form one conversation. Other columns
    are ignored, and empty input produces no edits. A very long text gets its own segment.
    """
    tables_bc = turns.sparkSession.sparkContext.broadcast(vars(RepairTables.of(costs)))
    rows = turns.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sizes_df = rows.groupBy(_conversation_key()).agg(
        F.sum(_turn_size()).alias("weight")
    )
    long_keys_df = checkpoint(
        sizes_df.where(F.col("weight") > SEGMENT_WEIGHT).select("conversation")
    )
    if long_keys_df.isEmpty():
        segments = _segment_short_conversations(rows)
    else:
        keyed_df = rows.select("*", _conversation_key())
        short_df, long_df = (
            lookup(keyed_df, long_keys_df, "conversation", how)[rows.columns]
            for how in ("anti", "semi")
        )
        segments = _segment_short_conversations(short_df).unionByName(
            _link_segments(
                _segment_long_conversations(long_df),
                lambda: RepairTables(**tables_bc.value),
            )
        )

    def build_scripts(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _build_script_batch(batch, RepairTables(**tables_bc.value), costs)

    return _map_segments(segments, build_scripts, _EDIT_SCRIPT_SCHEMA)


def get_repaired_turns(script: DataFrame) -> DataFrame:
    """Return the turns left after applying an edit script. Sort by ``segment`` and ``step`` to read."""
    retained_df = script.where(F.isnotnull("new_role"))
    return retained_df.select(
        "conv_id", "segment", "step", F.col("new_role").alias("role"), "text"
    )


def report(script: DataFrame) -> DataFrame:
    """Summarise each conversation: fault counts, ``cost``, the edits as ``audit``, and a digest.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent turns. The digest is the SHA-256 of the repaired ``role:text`` lines. It cannot be
    computed in parallel, so each conversation is streamed through a single task in batches.
    """
    sorted_df = script.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "step"
    )
    return _stream_conversations(
        sorted_df.drop("segment", "step"), _summarise_edits, _REPORT_SCHEMA
    )


def _conversation_key() -> Column:
    """Build a null-safe join key so that joins keep the conversation with a null id."""
    return F.struct("conv_id").alias("conversation")


def _turn_size() -> Column:
    return F.octet_length("text") + F.octet_length("role") + _TURN_OVERHEAD_BYTES


def _with_symbols(rows: DataFrame, is_duplicate: Column) -> DataFrame:
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = F.when(last_char == "", "blank").when(is_duplicate, "duplicate")
    initials = F.array(
        *map(F.lit, repair_tables.ROLE_INITIALS), F.left("role", F.lit(1))
    )
    role_index = F.array_position(initials, F.left("role", F.lit(1))) - 1
    symbol = (
        F.when(F.isnull("fault"), role_index)
        .when(F.col("fault") == "truncated", role_index + repair_tables.TRUNCATED)
        .otherwise(repair_tables.UNUSABLE)
    )
    flagged_df = rows.withColumn(
        "fault", fault.when(~last_char.isin(*".!?"), "truncated")
    )
    return flagged_df.withColumn("symbol", symbol)


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Assign each conversation to one segment. All later steps reuse this single shuffle."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    boundary_values = {
        "following": repair_tables.END_VECTOR_ID,
        "entered": repair_tables.START,
        "is_last": True,
    }
    flagged_df = _with_symbols(
        rows.repartition("conv_id"), F.row_number().over(dedup_window) > 1
    )
    boundary_cols = (
        F.lit(value).alias(name) for name, value in boundary_values.items()
    )
    return flagged_df.select(
        "*", F.lit(0).cast("long").alias("segment"), *boundary_cols
    )


def _segment_long_conversations(rows: DataFrame) -> DataFrame:
    """Range-partition long conversations into segments. A unique id spreads out identical rows."""
    indexed_df = checkpoint(rows.withColumn("copy", F.monotonically_increasing_id()))
    sort_cols = ["conv_id", *_SORT_COLUMNS, "copy"]
    sorted_df = checkpoint(
        indexed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    dedup_groups = sorted_df.groupBy("conv_id", "role", F.sha2("text", 256))
    first_seen_df = dedup_groups.agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("is_first")
    )
    cumulative_size = F.sum(_turn_size()).over(
        Window.partitionBy("slice").orderBy("place")
    )
    segment = F.shiftleft(F.col("slice").cast("long"), 32) + F.floor(
        cumulative_size / SEGMENT_WEIGHT
    )
    flagged_df = _with_symbols(
        sorted_df.join(first_seen_df, "place", "left"), F.isnull("is_first")
    )
    return checkpoint(
        flagged_df.select(*rows.columns, "fault", "symbol", segment.alias("segment"))
    )


def _link_segments(
    segments: DataFrame, get_tables: Callable[[], RepairTables]
) -> DataFrame:
    """Add each segment's next cost vector (``following``), entry state (``entered``) and ``is_last``."""

    def summarise_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = np.flatnonzero(batch["opens"])
        summaries = [
            get_tables().summary(symbols)
            for symbols in np.split(batch["symbol"].to_numpy(), starts[1:])
        ]
        before = pa.array([vectors.astype(np.int32) for vectors, _ in summaries])
        summary_batch = (
            batch.select(["conv_id", "segment"])
            .take(starts)
            .append_column("before", before)
        )
        return summary_batch.append_column(
            "exits", pa.array([exits.tobytes() for _, exits in summaries])
        )

    def backward_pass(rows: Iterable[tuple]) -> Iterator[tuple]:
        vector = repair_tables.END_VECTOR_ID
        is_last = True
        n_states = len(repair_tables.STATES)
        for conv_id, segment, before, exits in rows:
            yield conv_id, segment, vector, is_last, exits[
                n_states * vector : n_states * vector + n_states
            ]
            vector, is_last = before[vector], False

    def forward_pass(rows: Iterable[tuple]) -> Iterator[tuple]:
        state = repair_tables.START
        for *fields, exits in rows:
            yield *fields, state
            state = exits[state]

    links_df = _map_segments(segments, summarise_segments, _SUMMARY_SCHEMA)
    common_fields = "following int, is_last boolean"
    for step, sort_order, extra_field in (
        (backward_pass, F.desc, "exits binary"),
        (forward_pass, F.asc, "entered int"),
    ):
        sorted_df = links_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", sort_order("segment")
        )
        links_df = _stream_conversations(
            sorted_df,
            step,
            f"conv_id long, segment long, {common_fields}, {extra_field}",
        )
    links_df = links_df.select("*", _conversation_key()).drop("conv_id")
    keyed_df = segments.select("*", _conversation_key())
    return keyed_df.join(links_df, ["conversation", "segment"]).drop("conversation")


def _map_segments(
    segments: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted segments. ``opens`` flags each first turn."""
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        *_SORT_COLUMNS, "symbol"
    )
    flagged_df = segments.withColumn("opens", F.row_number().over(segment_window) == 1)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            func,
            frames.rebatch_by_group(
                batches, lambda batch: np.flatnonzero(batch["opens"])
            ),
        )

    return flagged_df.mapInArrow(process_partition, schema)


def _build_script_batch(
    rows: pa.RecordBatch, tables: RepairTables, costs: EditCosts
) -> pa.RecordBatch:
    starts = np.flatnonzero(rows["opens"])
    symbols = rows["symbol"].to_numpy()
    next_vectors, entry_states, is_last = (
        np.array(rows[n])[starts] for n in ("following", "entered", "is_last")
    )
    stops = np.append(starts[1:], len(rows))
    moves, exit_states = tables.trace(
        symbols, stops - starts, next_vectors, entry_states
    )

    # Each turn emits the inserts before it, then its own edit. The last also emits trailing inserts.
    n_edits = moves.n_inserted.astype(int) + 1
    n_edits[stops - 1] += np.take(repair_tables.N_MISSING_TURNS, exit_states) * is_last
    turn_idx = ragged.owners(n_edits)
    offset = ragged.ranges(-moves.n_inserted.astype(int), n_edits)
    segment_idx = starts.searchsorted(turn_idx, "right") - 1
    state = np.where(offset > 0, exit_states[segment_idx], moves.state[turn_idx])
    n_transitions = np.where(
        offset > 0, offset - 1, offset + moves.n_inserted[turn_idx]
    )
    for n in range(n_transitions.max()):
        state = np.where(
            n_transitions > n, np.take(repair_tables.NEXT_STATE, state), state
        )

    edit = np.where(offset == 0, moves.letter[turn_idx].view("S1"), b"I")
    cost_by_edit = {b"D": costs.delete, b"I": costs.insert, b"R": costs.rerole}
    cost = np.select(
        [edit == code for code in cost_by_edit], list(cost_by_edit.values())
    )
    cost += costs.truncated * (
        np.isin(edit, [b"K", b"R"]) & (symbols[turn_idx] >= repair_tables.TRUNCATED)
    )
    source_turns = rows.select(["turn", "role", "fault", "text"]).take(
        pa.array(turn_idx, mask=offset != 0)
    )
    expected_role = pa.array(
        repair_tables.EXPECTED_ROLE, source_turns["role"].type
    ).take(pa.array(state, mask=edit == b"D"))
    return pa.record_batch(
        {name: rows[name].take(turn_idx) for name in ("conv_id", "segment")}
        | {name: source_turns[name] for name in ("turn", "role", "fault")}
        | {
            "step": ragged.ranges(0, np.add.reduceat(n_edits, starts)).astype(np.int32),
            "edit": pa.array(edit).cast(pa.string()),
            "cost": cost.astype(np.int32),
            "new_role": pc.if_else(edit == b"K", source_turns["role"], expected_role),
            "text": source_turns["text"].fill_null(""),
        }
    )


def _stream_conversations(
    sorted_df: DataFrame,
    step: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each conversation's rows through ``step`` lazily. The first column must be its id."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            result
            for _, group in groupby(rows, lambda row: row[0])
            for result in step(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return sorted_df.mapInArrow(process_partition, schema)


def _summarise_edits(edits: Iterable[tuple]) -> Iterator[tuple]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    prev_turn = prev_initial = None
    for conv_id, turn, role, fault, edit, cost, new_role, text in edits:
        audit.append(ord(edit))
        counts["cost"] += cost
        if new_role is not None:
            digest.update(f"{separator}{new_role}:{text}".encode())
            separator = "\n"
        if edit != "I":
            counts[fault] += 1
            counts["gaps"] += prev_turn is not None and max(turn - prev_turn - 1, 0)
            counts["illegal"] += (
                prev_initial is not None
                and (prev_initial, role[:1]) not in _VALID_TRANSITIONS
            )
            prev_turn, prev_initial = turn, role[:1]
    metrics = (counts[name] for name in ("gaps", *_FAULTS, "illegal", "cost"))
    yield conv_id, *metrics, audit.decode(), digest.hexdigest()
