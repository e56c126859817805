"""Compile multiple regular expressions into one minimal deterministic automaton (DFA) over bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and `(?i:...)`
(ASCII only). Anchors, lookarounds and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts.
SENTINEL_BYTE = 0xFF
MAX_STATES = 2**16
LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where `transitions[state, byte]` is the next state.

    `accepts[state, pattern]` is true if a match of the pattern ends in that state.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run speculatively in lockstep, each from the start state.
        The actual state is then propagated into each lane until it converges with the speculative
        one, which takes a few bytes unless a match crosses the lane boundary.
        """
        table = self.transitions.ravel()
        padded = np.append(
            data, np.full(-len(data) % LANE_BYTES, SENTINEL_BYTE, np.uint8)
        )
        columns = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        states = np.zeros((LANE_BYTES + 1, columns.shape[1]), table.dtype)
        for step, column in enumerate(columns):
            states[step + 1] = table.take(states[step] * 256 + column)
        states = states[1:].T.ravel()[: len(data)]

        positions = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        while len(positions):
            actual_states = table[states[positions - 1] * 256 + data[positions]]
            is_mismatch = actual_states != states[positions]
            states[positions] = actual_states
            positions = positions[is_mismatch & (positions + 1 < len(data))] + 1
        return states


class Matcher:
    """Finds the end of a single pattern's longest match from a given start offset."""

    def __init__(self, pattern: str) -> None:
        automaton = compile_patterns([pattern])
        transitions = automaton.transitions
        accepts = automaton.accepts[:, 0]
        is_absorbing = (transitions == np.arange(len(transitions))[:, None]).all(axis=1)
        self._transitions = transitions.tolist()
        self._accepts = accepts.tolist()
        self._dead = int(np.flatnonzero(is_absorbing & ~accepts)[0])

    def end(self, data: bytes, start: int, stop: int) -> int:
        """Return the end of the longest match in `data[start:stop]`, or `start` if none exists."""
        state, match_end = 0, start
        for position in range(start, stop):
            state = self._transitions[state][data[position]]
            if state == self._dead:
                break
            if self._accepts[state]:
                match_end = position + 1
        return match_end


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile `patterns` into a DFA anchored at the first byte.

    With `find_starts`, the DFA must be run over reversed input and accepts wherever a match begins.
    """
    nfa = _NFA(backwards=find_starts)
    if find_starts:
        nfa.moves[0].append((frozenset(range(256)), 0))
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    final_states = [nfa.add(tree, nfa.fork(0), tree.state.flags) for tree in trees]
    return _minimise_dfa(_nfa_to_dfa(nfa, final_states))


class _NFA:
    """A nondeterministic automaton built from parsed patterns using Thompson's construction."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.moves: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.skips: dict[int, list[int]] = defaultdict(list)
        self.n_states = 1

    def fork(self, *sources: int) -> int:
        """Add and return a new state with an epsilon transition from each of `sources`."""
        for source in sources:
            self.skips[source].append(self.n_states)
        self.n_states += 1
        return self.n_states - 1

    def add(self, tree: _parser.SubPattern, state: int, flags: int) -> int:
        """Append a pattern at `state` and return its final state."""
        for opcode, value in reversed(tree) if self.backwards else tree:
            if opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                target = self.fork()
                self.moves[state].append(
                    (_bytes_matching((opcode, value), flags), target)
                )
                state = target
            elif opcode is _parser.SUBPATTERN:
                _, added_flags, removed_flags, subpattern = value
                state = self.add(
                    subpattern, state, (flags | added_flags) & ~removed_flags
                )
            elif opcode is _parser.BRANCH:
                state = self.fork(
                    *(self.add(branch, self.fork(state), flags) for branch in value[1])
                )
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(*value, state, flags)
            else:
                raise re.error(
                    f"{opcode} has no counterpart in a deterministic automaton"
                )
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        tree: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(tree, state, flags)
        if max_count is _parser.MAXREPEAT:
            loop_state = self.fork(state)
            self.skips[self.add(tree, loop_state, flags)].append(loop_state)
            return self.fork(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(tree, self.fork(exit_states[-1]), flags))
        return self.fork(*exit_states)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, frontier = set(), set(states)
        while frontier:
            visited |= frontier
            frontier = {
                target for state in frontier for target in self.skips[state]
            } - visited
        return frozenset(visited)


def _bytes_matching(node: tuple, flags: int) -> frozenset[int]:
    pattern = _compiler.compile(_parser.SubPattern(_parser.State(), [node]), flags)
    return frozenset(
        byte for byte in range(SENTINEL_BYTE) if pattern.match(bytes([byte]))
    )


def _nfa_to_dfa(nfa: _NFA, final_states: Sequence[int]) -> Automaton:
    """Convert an NFA to a DFA using subset construction over byte equivalence classes."""
    byte_sets = {byte_set for moves in nfa.moves.values() for byte_set, _ in moves}
    signatures = [
        [byte == SENTINEL_BYTE, *(byte in byte_set for byte_set in byte_sets)]
        for byte in range(256)
    ]
    _, representatives, byte_class = np.unique(
        signatures, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        transitions.append([])
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                target for byte_set, target in moves if byte in byte_set
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1].append(state_ids[next_subset])
        if len(subsets) > MAX_STATES:
            raise re.error(
                f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
            )
    accepts = np.array(
        [[final in subset for final in final_states] for subset in subsets], bool
    )
    return Automaton(np.array(transitions, np.int32)[:, byte_class.ravel()], accepts)


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining groups until their states are equivalent."""

    def assign_group_ids(rows: np.ndarray) -> np.ndarray:
        ids: dict[bytes, int] = {}
        return np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in rows], np.int32
        )

    groups = assign_group_ids(automaton.accepts)
    previous_groups = None
    while not np.array_equal(groups, previous_groups):
        previous_groups = groups
        groups = assign_group_ids(
            np.column_stack([groups, groups[automaton.transitions]])
        )
    representatives = np.unique(groups, return_index=True)[1]
    transitions = np.ascontiguousarray(groups[automaton.transitions[representatives]])
    return Automaton(transitions, automaton.accepts[representatives])
