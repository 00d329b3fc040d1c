"""Probabilistic automata inferred from example strings by merging prefix-tree states.

Two states merge if their suffix distributions agree within the Hoeffding bound (Carrasco and Oncina, 1994). Only
states of equal depth are compared (Ron, Singer and Tishby, 1995), which preserves the two most distinctive
features of a credential: its fixed prefix and its length. The only cycles are self-loops at depth `HEAD_LENGTH`
that consume the tail of a long string, so the automaton's size is bounded regardless of example length.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import log, sqrt
from typing import NamedTuple

import numpy as np

from latelane.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges

# Credential characters, grouped into classes that formats typically use in full.
CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/_.-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# End-of-string symbol.
END = len(ALPHABET)
# Number of leading characters modelled by position. The remaining characters share one distribution.
HEAD_LENGTH = 200

_SYMBOL_TO_CLASS = [
    class_id
    for class_id, members in enumerate([*CHARACTER_CLASSES, "$"])
    for _ in members
]
# Two-level additive smoothing: unseen classes get non-zero probability, and symbols within a class tend toward uniform.
_CLASS_PRIOR = 0.02
_MEMBER_PRIOR = 0.2


class Example(NamedTuple):
    """A training string reduced to its head and the count of each `ALPHABET` symbol in its tail."""

    head: str
    tail: tuple[int, ...]

    @classmethod
    def of(cls, text: str) -> Example:
        return cls(
            text[:HEAD_LENGTH],
            tuple(text.count(symbol, HEAD_LENGTH) for symbol in ALPHABET),
        )


class _State:
    """An automaton state with per-symbol counts and outgoing transitions."""

    __slots__ = ("counts", "successors")

    def __init__(self):
        self.counts: Counter[int] = Counter()
        self.successors: dict[int, _State] = {}


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables indexed by state and symbol.

    State 0 is the start state. The last state is a sink for input that extends beyond the training examples.
    """

    successor: np.ndarray
    log_probability: np.ndarray

    def log_likelihoods(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        beyond: Callable[..., np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the base-2 log-likelihood of each span, vectorised across spans.

        There is no training data for input past the sink state. `beyond(symbols, starts, ends, consumed)` scores the
        remainder of such spans after their first `consumed` symbols. If omitted, the remainder incurs no penalty.
        """
        scores = np.zeros(len(starts))
        state = np.zeros(len(starts), np.intp)
        positions = starts.copy()
        active = np.flatnonzero(starts < ends)
        sink_state = len(self.successor) - 1
        for _ in range(HEAD_LENGTH + 1):
            if not len(active):
                break
            transition = state[active], symbols[positions[active]]
            scores[active] += self.log_probability[transition]
            state[active] = next_state = self.successor[transition]
            positions[active] += 1
            active = active[
                (positions[active] < ends[active]) & (next_state != sink_state)
            ]
        # Any span that is still active is in a self-loop state.
        tail_lengths = ends[active] - positions[active]
        tail_transitions = (
            np.repeat(state[active], tail_lengths),
            symbols[concat_ranges(positions[active], tail_lengths)],
        )
        scores[active] += segment_sums(
            self.log_probability[tail_transitions],
            lengths_to_offsets(tail_lengths),
            np.float64,
        )
        if beyond is not None:
            in_sink = np.flatnonzero(state == sink_state)
            scores[in_sink] += beyond(
                symbols,
                starts[in_sink],
                ends[in_sink],
                positions[in_sink] - starts[in_sink],
            )
        return scores + self.log_probability[state, END]


def infer_automaton(
    examples: Iterable[str | Example], significance: float = 0.01
) -> Automaton:
    """Infer an automaton from strings over `ALPHABET`, regardless of order. A lower `significance` merges more states."""
    margin = sqrt(log(2 / significance) / 2)
    levels = [
        [
            _build_prefix_tree(
                sorted(Example.of(ex) if isinstance(ex, str) else ex for ex in examples)
            )
        ]
    ]
    while parents := [state for state in levels[-1] if state.successors]:
        # Merge siblings first: individually they have too few examples to be distinguished from other formats.
        for parent in parents:
            _merge_successors([parent], margin)
        levels.append(_merge_successors(parents, margin))
    return _build_automaton([state for level in levels for state in level])


def _merge_successors(parents: list[_State], margin: float) -> list[_State]:
    """Merge each successor, most frequent first, into the closest compatible one and return the remaining states."""
    merged_into = dict.fromkeys(
        state for parent in parents for state in parent.successors.values()
    )
    representatives: list[_State] = []
    for state in sorted(merged_into, key=lambda state: -state.counts.total()):
        candidates = [
            other for other in representatives if _are_compatible(other, state, margin)
        ]
        merged_into[state] = min(
            candidates,
            key=lambda candidate: _max_frequency_diff(candidate, state),
            default=state,
        )
        if candidates:
            _merge_state(state, merged_into[state])
        else:
            representatives.append(state)
    for parent in parents:
        parent.successors = {
            symbol: merged_into[state] for symbol, state in parent.successors.items()
        }
    return representatives


def _build_prefix_tree(examples: Iterable[Example]) -> _State:
    root = _State()
    for head, tail in examples:
        state = root
        for symbol in map(ALPHABET.index, head):
            state.counts[symbol] += 1
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.counts.update(
            {symbol: count for symbol, count in enumerate(tail) if count}
        )
        state.counts[END] += 1
    return root


def _max_frequency_diff(first: _State, second: _State) -> float:
    """Return the largest difference between two states in the relative frequency of any symbol or character class."""
    diffs = (
        _count_vector(first) / first.counts.total()
        - _count_vector(second) / second.counts.total()
    )
    return max(np.abs(diffs).max(), np.abs(np.bincount(_SYMBOL_TO_CLASS, diffs)).max())


def _are_compatible(first: _State, second: _State, margin: float) -> bool:
    """Return whether two states, and recursively their successors, agree within the Hoeffding bound."""
    bound = margin * (first.counts.total() ** -0.5 + second.counts.total() ** -0.5)
    if bound >= 1:
        return True
    if _max_frequency_diff(first, second) > bound:
        return False
    shared_symbols = first.successors.keys() & second.successors.keys()
    return all(
        _are_compatible(first.successors[symbol], second.successors[symbol], margin)
        for symbol in shared_symbols
    )


def _merge_state(source: _State, target: _State) -> None:
    target.counts.update(source.counts)
    for symbol, successor in source.successors.items():
        if target.successors.setdefault(symbol, successor) is not successor:
            _merge_state(successor, target.successors[symbol])


def _count_vector(state: _State) -> np.ndarray:
    counts = np.zeros(END + 1)
    counts[list(state.counts)] = list(state.counts.values())
    return counts


def _build_automaton(states: list[_State]) -> Automaton:
    """Build the automaton from smoothed counts. Unseen symbols follow the transition of the state's most frequent one."""
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    successor = np.full((len(states) + 1, END), len(states), np.int32)
    log_probability = np.zeros((len(states) + 1, END + 1), np.float32)
    for state_id, state in enumerate(states):
        if state.successors:
            successor[state_id] = state_ids[
                state.successors[max(state.successors, key=state.counts.get)]
            ]
            successor[state_id, list(state.successors)] = [
                state_ids[target] for target in state.successors.values()
            ]
        elif state.counts.keys() - {END}:
            successor[state_id] = state_id
        counts = _count_vector(state)
        class_counts = np.bincount(_SYMBOL_TO_CLASS, counts) + _CLASS_PRIOR
        symbol_counts = counts + _MEMBER_PRIOR
        class_scale = (
            class_counts
            / class_counts.sum()
            / np.bincount(_SYMBOL_TO_CLASS, symbol_counts)
        )
        log_probability[state_id] = np.log2(
            symbol_counts * class_scale[_SYMBOL_TO_CLASS]
        )
    return Automaton(successor, log_probability)
