"""Learn a probabilistic automaton from example strings (ALERGIA; Carrasco and Oncina, 1994).

The examples form a prefix tree over character classes. A state is merged into an earlier one if their
suffix distributions are indistinguishable under the Hoeffding bound. Each state also counts individual
characters, so a fixed prefix keeps its own states while a random suffix collapses into a loop.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from pagetide.llm.words import counts_to_offsets, offsets_to_group_ids, concat_ranges

# Characters in the same class share a transition.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    string.ascii_uppercase,
    "+/",
    "_-",
    ".",
    "=",
)
ALPHABET = "".join(_CHAR_CLASSES).encode()

_END_BYTE = 0
_CHAR_CLASS_BY_BYTE = {
    ord(character): char_class
    for char_class in _CHAR_CLASSES
    for character in char_class
} | {_END_BYTE: ""}

# Pseudo-count added to each state from the global byte distribution, to cover unseen bytes.
_SMOOTHING = 2.0

# Chunk and tail sizes in bytes. The tail alone usually determines a chunk's end state, regardless of its start state.
_CHUNK, _CHUNK_TAIL = 256, 32


@dataclass(frozen=True)
class Automaton:
    """Log2 probabilities (``bits``) and next states (``following``), indexed by state and byte. Byte 0 ends a string."""

    bits: np.ndarray
    following: np.ndarray

    def log_likelihood(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the base-2 log-likelihood of each ``data[start:end]``.

        Evaluation is vectorized across all chunks of all strings. Each chunk's start state comes from composing
        the transitions of the preceding chunks, so a long string needs no more vectorized steps than a short one.
        """
        chunk_counts = np.maximum(-((starts - ends) // _CHUNK), 1)
        chunk_offsets = counts_to_offsets(chunk_counts)
        string_ids = offsets_to_group_ids(chunk_offsets)
        chunk_starts = starts[string_ids] + _CHUNK * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        lengths = np.minimum(ends[string_ids] - chunk_starts, _CHUNK)
        states = np.zeros(len(chunk_starts), np.intp)
        non_final_chunks = np.flatnonzero(chunk_starts + _CHUNK < ends[string_ids])
        for chunk, transitions in zip(
            non_final_chunks,
            (
                self._moves(data, chunk_starts[non_final_chunks])
                if len(non_final_chunks)
                else ()
            ),
        ):
            states[chunk + 1] = transitions[states[chunk]]
        totals, states = self._walk(data, chunk_starts, lengths, states)
        return (
            np.bincount(string_ids, totals, len(starts))
            + self.bits[states[chunk_offsets[1:] - 1], _END_BYTE]
        )

    def _walk(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the log2 probability and end state of each chunk, given its start state."""
        order = np.argsort(-lengths.astype(np.int16), kind="stable")
        starts = starts[order]
        lengths = lengths[order]
        states = states[order]
        totals = np.zeros(len(order))
        log_probs = self.bits.ravel()
        transitions = self.following.ravel()
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            flat_indices = states[:num_active] * 256 + data[starts[:num_active] + step]
            totals[:num_active] += log_probs[flat_indices]
            states[:num_active] = transitions[flat_indices]
        totals[order], states[order] = totals.copy(), states.copy()
        return [totals, states]

    def _moves(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the end state of each full chunk for every possible start state."""

        def compute_end_states(offsets: np.ndarray, num_steps: int) -> np.ndarray:
            states = np.tile(np.arange(len(self.bits)), (len(offsets), 1))
            for step in range(num_steps):
                states = self.following[states, data[offsets + step, None]]
            return states

        end_states = compute_end_states(starts + _CHUNK - _CHUNK_TAIL, _CHUNK_TAIL)
        is_ambiguous = (end_states != end_states[:, :1]).any(axis=1)
        end_states[is_ambiguous] = compute_end_states(starts[is_ambiguous], _CHUNK)
        return end_states


@dataclass(eq=False)
class _State:
    visits: int = 0
    emitted: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)

    def shares(self) -> Counter:
        """Return the relative frequency of each next character and character class."""
        frequencies = Counter()
        for byte, count in self.emitted.items():
            frequencies[byte] += count / self.visits
            frequencies[_CHAR_CLASS_BY_BYTE[byte]] += count / self.visits
        return frequencies


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Infer an automaton from non-empty ``examples`` over ``ALPHABET``. A lower ``significance`` merges more states."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, label)
        for state in states
        for label, child in state.children.items()
        if child not in states
    ]:
        parent, label = max(frontier, key=lambda edge: edge[0].children[edge[1]].visits)
        candidate = parent.children[label]
        if compatible_states := [
            target
            for target in states
            if _are_compatible(target, candidate, hoeffding_factor)
        ]:
            parent.children[label] = max(
                compatible_states, key=lambda target: _score_merge(target, candidate)
            )
            _merge_states(parent.children[label], candidate)
        else:
            states.append(candidate)
    return _build_transition_tables(states)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for byte in (*example, _END_BYTE):
            state.visits += 1
            state.emitted[byte] += 1
            if byte != _END_BYTE:
                state = state.children.get(
                    _CHAR_CLASS_BY_BYTE[byte]
                ) or state.children.setdefault(_CHAR_CLASS_BY_BYTE[byte], _State())
    return root


def _are_compatible(target: _State, candidate: _State, hoeffding_factor: float) -> bool:
    stack = [(target, candidate)]
    while stack:
        target, candidate = stack.pop()
        bound = hoeffding_factor * (target.visits**-0.5 + candidate.visits**-0.5)
        if bound >= 1:
            continue
        target_freqs, candidate_freqs = target.shares(), candidate.shares()
        if any(
            abs(target_freqs[symbol] - candidate_freqs[symbol]) > bound
            for symbol in target_freqs.keys() | candidate_freqs.keys()
        ):
            return False
        stack += [
            (target.children[label], child)
            for label, child in candidate.children.items()
            if label in target.children
        ]
    return True


def _score_merge(target: _State, candidate: _State) -> float:
    """Return the log-likelihood of the candidate's emissions under ``target``, used to rank compatible states."""
    total = target.visits + len(_CHAR_CLASS_BY_BYTE) / 2
    return sum(
        count * math.log((target.emitted[byte] + 0.5) / total)
        for byte, count in candidate.emitted.items()
    )


def _merge_states(target: _State, candidate: _State) -> None:
    stack = [(target, candidate)]
    while stack:
        target, candidate = stack.pop()
        target.visits += candidate.visits
        target.emitted.update(candidate.emitted)
        for label, child in candidate.children.items():
            if target.children.setdefault(label, child) is not child:
                stack.append((target.children[label], child))


def _build_transition_tables(states: list[_State]) -> Automaton:
    """Build the smoothed tables. Unseen transitions lead to an extra fallback state that uses the global frequencies."""
    counts = np.zeros((len(states) + 1, 256))
    transitions = np.full(counts.shape, len(states), np.intp)
    for state_id, state in enumerate(states):
        counts[state_id, list(state.emitted)] = list(state.emitted.values())
        for label, child in state.children.items():
            transitions[state_id, list(label.encode())] = states.index(child)
    global_counts = counts.sum(axis=0) + 1 / 256
    for char_class in _CHAR_CLASSES:
        global_counts[list(char_class.encode())] += global_counts[
            list(char_class.encode())
        ].mean()
    counts += _SMOOTHING * global_counts / global_counts.sum()
    return Automaton(np.log2(counts / counts.sum(axis=1, keepdims=True)), transitions)
