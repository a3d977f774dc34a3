"""Minimum-cost edits that make a sequence of turns a valid conversation, using Four-Russians tables.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs,
and is recognised by a four-state automaton. A cost vector holds, for each state, the cost of
repairing all remaining turns. After subtracting the minimum only a few distinct vectors exist, so
the effect of every block of turns on every vector is precomputed (Masek and Paterson 1980).

A backward pass processes each conversation block by block using table lookups, and each block is
then expanded backward into per-turn vectors. With the remaining cost known, the trace picks the
alphabetically first optimal edit at each turn, giving the lexicographically smallest optimal script.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

from stopwise.llm import ragged

BLOCK_SIZE = 4
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A turn's symbol is the index of its role's initial (3 for other roles), plus TRUNCATED if truncated.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE, _PADDING = 4, 8, 9
_N_SYMBOLS = 10
# For each state: the only role an edit can assign to the next turn, and the resulting state.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# For each state: the number of turns needed to complete a conversation that ends in it.
N_MISSING_TURNS = (0, 2, 1, 0)
# The id of the cost vector at the end of a conversation.
END_VECTOR_ID = 0


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is added per retained truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if not all(cost in range(1, 10) for cost in astuple(self)):
            raise ValueError(
                "costs must be whole numbers from 1 to 9, which keeps the tables small"
            )


class Transitions(NamedTuple):
    """Per-turn arrays: the preceding state, the number of turns inserted before it, and its edit code."""

    state: np.ndarray
    n_inserted: np.ndarray
    letter: np.ndarray


def _enumerate_transitions(
    costs: EditCosts, symbol: int, state: int
) -> list[tuple[int, str, int]]:
    """Return the cost, edits and next state of every transition that consumes one turn."""
    if symbol == _PADDING:
        return [(0, " ", state)]
    role_id = symbol % TRUNCATED
    penalty = costs.truncated * (symbol >= TRUNCATED)
    transitions = []
    for inserts in ("", "I", "II"):
        options = [(costs.delete, "D", state)]
        if symbol != UNUSABLE:
            options.append((penalty + costs.rerole, "R", NEXT_STATE[state]))
            if role_id == ROLE_INITIALS.index(EXPECTED_ROLE[state][0]):
                options.append((penalty, "K", NEXT_STATE[state]))
            if role_id == ROLE_INITIALS.index("s") and state == START:
                options.append((penalty, "K", AFTER_SYSTEM))
        transitions += [
            (cost + costs.insert * len(inserts), inserts + edit, dst)
            for cost, edit, dst in options
        ]
        state = NEXT_STATE[state]
    return transitions


@dataclass(frozen=True, eq=False)
class RepairTables:
    """Lookup tables indexed by the id of the following cost vector, then by symbol or block id.

    ``before`` and ``block_before`` give the id of the preceding vector. For each state, ``moves``
    gives the insertion count, edit code and next state of the optimal transition, and ``block_exit``
    gives the state after the block's optimal transitions.
    """

    before: np.ndarray
    moves: np.ndarray
    block_before: np.ndarray
    block_exit: np.ndarray

    @classmethod
    def of(cls, costs: EditCosts) -> RepairTables:
        transitions = [
            [_enumerate_transitions(costs, symbol, state) for state in STATES]
            for symbol in range(_N_SYMBOLS)
        ]
        vectors = [tuple(costs.insert * n for n in N_MISSING_TURNS)]
        before = []
        moves = []
        for next_vector in vectors:
            for by_state in transitions:
                best = [
                    min((c + next_vector[dst], edits, dst) for c, edits, dst in options)
                    for options in by_state
                ]
                vector = tuple(cost - min(best)[0] for cost, _, _ in best)
                if vector not in vectors:
                    vectors.append(vector)
                before.append(vectors.index(vector))
                moves += [
                    (len(edits) - 1, ord(edits[-1]), dst) for _, edits, dst in best
                ]
        before = np.array(before, np.min_scalar_type(len(vectors))).reshape(
            -1, _N_SYMBOLS
        )
        moves = np.array(moves, np.uint8).reshape(
            len(vectors), _N_SYMBOLS, len(STATES), 3
        )

        # Extend blocks by prepending a symbol, which becomes the least significant digit of the block id.
        block_before, block_exit = before, moves[..., 2]
        for _ in range(BLOCK_SIZE - 1):
            entry_states = moves[block_before, :, :, 2]
            block_exit = np.take_along_axis(
                block_exit[:, :, None], entry_states, axis=3
            )
            block_exit = block_exit.reshape(len(vectors), -1, len(STATES))
            block_before = before[block_before].reshape(len(vectors), -1)
        return cls(before, moves, block_before, block_exit)

    def summary(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each vector that could follow these turns to the preceding vector and per-state exit states."""
        vector_ids = np.arange(len(self.before))
        exit_states = np.tile(np.array(STATES, np.uint8), (len(vector_ids), 1))
        for block_id in _encode_blocks(
            _split_into_blocks(symbols, np.array([len(symbols)]))[0]
        )[::-1]:
            exit_states = np.take_along_axis(
                exit_states, self.block_exit[vector_ids, block_id], axis=1
            )
            vector_ids = self.block_before[vector_ids, block_id]
        return vector_ids, exit_states

    def trace(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        next_vectors: np.ndarray,
        entry_states: np.ndarray,
    ) -> tuple[Transitions, np.ndarray]:
        """Return the optimal transitions for a batch of turn sequences, and each sequence's exit state.

        ``next_vectors`` holds the id of the cost vector after each sequence, and ``entry_states`` the
        state in which each sequence starts.
        """
        blocks, n_blocks = _split_into_blocks(symbols, lengths)
        block_ids = _encode_blocks(blocks)
        block_starts = ragged.lengths_to_offsets(n_blocks)[:-1]
        longest_first = np.argsort(-n_blocks)
        n_active = np.searchsorted(
            -n_blocks[longest_first], -np.arange(n_blocks.max(initial=0))
        )
        steps = [
            (longest_first[:n], block_starts[longest_first[:n]] + i)
            for i, n in enumerate(n_active)
        ]

        vectors, states = np.zeros((2, len(blocks), BLOCK_SIZE), int)
        next_vectors = next_vectors.copy()
        exit_states = entry_states.copy()
        for seq_ids, idx in reversed(steps):
            vectors[idx, -1] = next_vectors[seq_ids]
            next_vectors[seq_ids] = self.block_before[
                next_vectors[seq_ids], block_ids[idx]
            ]
        for seq_ids, idx in steps:
            states[idx, 0] = exit_states[seq_ids]
            exit_states[seq_ids] = self.block_exit[
                vectors[idx, -1], block_ids[idx], exit_states[seq_ids]
            ]

        for i in range(BLOCK_SIZE - 1, 0, -1):
            vectors[:, i - 1] = self.before[vectors[:, i], blocks[:, i]]
        for i in range(BLOCK_SIZE - 1):
            states[:, i + 1] = self.moves[vectors[:, i], blocks[:, i], states[:, i], 2]
        vectors = vectors[blocks != _PADDING]
        states = states[blocks != _PADDING]
        return (
            Transitions(states, *self.moves[vectors, symbols, states, :2].T),
            exit_states,
        )


def _split_into_blocks(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of symbols per block, padding each sequence's last block, and the block counts."""
    n_blocks = -(-lengths // BLOCK_SIZE)
    padded = np.full(n_blocks.sum() * BLOCK_SIZE, _PADDING)
    padded[
        ragged.ranges(ragged.lengths_to_offsets(n_blocks)[:-1] * BLOCK_SIZE, lengths)
    ] = symbols
    return padded.reshape(-1, BLOCK_SIZE), n_blocks


def _encode_blocks(blocks: np.ndarray) -> np.ndarray:
    return blocks @ _N_SYMBOLS ** np.arange(BLOCK_SIZE)
