"""Compile multiple regular expressions into one minimal byte-level deterministic finite automaton (DFA)."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from re import DOTALL, IGNORECASE, _parser

import numpy as np

# This byte never occurs in UTF-8. No pattern matches it, so it can separate texts that are scanned together.
SEPARATOR = 0xFF

_ANY_BYTE = frozenset(range(SEPARATOR))
# (category, negated category, ASCII characters) for each shorthand character class.
_SHORTHANDS = (
    (_parser.CATEGORY_DIGIT, _parser.CATEGORY_NOT_DIGIT, string.digits),
    (_parser.CATEGORY_SPACE, _parser.CATEGORY_NOT_SPACE, string.whitespace),
    (
        _parser.CATEGORY_WORD,
        _parser.CATEGORY_NOT_WORD,
        string.ascii_letters + string.digits + "_",
    ),
)
_MAX_PATTERNS = 63
_MAX_STATES = 50_000
# Odd, so that the lanes of a scan do not compete for the same cache lines.
_LANE_BYTES = 1021


@dataclass(frozen=True)
class Automaton:
    """A byte-level DFA with start state 0.

    `transitions[state, byte]` is the next state. Bit `i` of `accepts[state]` is set if the state accepts pattern `i`.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that all advance one byte per step. Each lane speculatively begins in the
        start state; the preceding lane continues into it and overwrites its states until the two converge.
        """
        table = self.transitions.ravel()
        states = np.full(len(data) + 1, -1, np.int32)
        cursors = np.arange(0, len(data), _LANE_BYTES)
        states[cursors] = current = np.zeros(len(cursors), np.int32)
        while len(cursors):
            current = table.take(current << 8 | data.take(cursors))
            cursors += 1
            is_active = states.take(cursors) != current
            is_active[-1] &= cursors[-1] < len(data)
            states[cursors] = current
            if not is_active.all():
                cursors = cursors[is_active]
                current = current[is_active]
        return states[1:]

    def longest_matches(self, data: memoryview, start: int) -> dict[int, int]:
        """Match from `start` and return the last end offset for each bitmask of accepted patterns."""
        next_state = self.transitions.item
        accepts = self.accepts.item
        state, ends = 0, {accepts(0): start}
        for position in range(start, len(data)):
            state = next_state(state, data[position])
            if state == next_state(state, SEPARATOR):
                break
            ends[accepts(state)] = position + 1
        return ends


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    r"""Compile all patterns into one DFA using subset construction and minimisation.

    With `anywhere`, a match may begin at any byte. With `backwards`, the automaton reads reversed text, so it
    accepts where a match starts. Supports literals, character classes, `\d`, `\s`, `\w` and their negations,
    groups, the flags `i` and `s`, alternation and greedy quantifiers; anything else raises a `ValueError`.
    """
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {_MAX_PATTERNS} patterns")
    nfa = _NFA(backwards)
    start = nfa.new_node()
    if anywhere:
        nfa.moves[start].append((_ANY_BYTE | {SEPARATOR}, start))
    parsed = [_parser.parse(pattern.encode()) for pattern in patterns]
    final_nodes = [
        nfa.add_sequence(items, nfa.follow(start), items.state.flags)
        for items in parsed
    ]
    byte_classes, table, accepts = _determinise(nfa, start, final_nodes)
    table, accepts = _minimise(table, accepts)
    return Automaton(np.ascontiguousarray(table[:, byte_classes], np.int32), accepts)


@dataclass
class _NFA:
    """A nondeterministic automaton with byte-set transitions (`moves`) and epsilon transitions (`skips`) per node."""

    backwards: bool
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    skips: list[list[int]] = field(default_factory=list)

    def new_node(self) -> int:
        self.moves.append([])
        self.skips.append([])
        return len(self.moves) - 1

    def follow(self, *nodes: int) -> int:
        """Add and return a node with an epsilon transition from each of `nodes`."""
        successor = self.new_node()
        for node in nodes:
            self.skips[node].append(successor)
        return successor

    def closure(self, nodes: set[int]) -> frozenset[int]:
        visited, stack = set(nodes), list(nodes)
        while stack:
            unvisited = set(self.skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def add_sequence(self, items: Sequence, node: int, flags: int) -> int:
        """Add an NFA fragment that matches the parsed `items` starting at `node`, and return its end node."""
        for opcode, value in reversed(list(items)) if self.backwards else items:
            if opcode is _parser.SUBPATTERN:
                _, flags_on, flags_off, subpattern = value
                node = self.add_sequence(
                    subpattern, node, (flags | flags_on) & ~flags_off
                )
            elif opcode is _parser.BRANCH:
                node = self.follow(
                    *(
                        self.add_sequence(branch, self.follow(node), flags)
                        for branch in value[1]
                    )
                )
            elif opcode is _parser.MAX_REPEAT:
                node = self._add_repeat(*value, node, flags)
            else:
                target = self.new_node()
                self.moves[node].append((_byte_set(opcode, value, flags), target))
                node = target
        return node

    def _add_repeat(
        self, min_count: int, max_count: int, items: Sequence, node: int, flags: int
    ) -> int:
        for _ in range(min_count):
            node = self.add_sequence(items, node, flags)
        if max_count == _parser.MAXREPEAT:
            loop = self.follow(node)
            self.skips[self.add_sequence(items, loop, flags)].append(loop)
            return self.follow(loop)
        exits = [node]
        for _ in range(max_count - min_count):
            exits.append(self.add_sequence(items, exits[-1], flags))
        return self.follow(*exits)


def _byte_set(opcode, value, flags: int) -> frozenset[int]:
    if opcode in (_parser.LITERAL, _parser.RANGE):
        matched = bytes(
            [value] if opcode is _parser.LITERAL else range(value[0], value[1] + 1)
        )
        return _ANY_BYTE & frozenset(
            matched + matched.swapcase() if flags & IGNORECASE else matched
        )
    if opcode is _parser.CATEGORY:
        category, _, characters = next(
            shorthand for shorthand in _SHORTHANDS if value in shorthand
        )
        return (
            frozenset(characters.encode())
            if value is category
            else _ANY_BYTE.difference(characters.encode())
        )
    if opcode is _parser.ANY and flags & DOTALL:
        return _ANY_BYTE
    if opcode in (_parser.NOT_LITERAL, _parser.ANY):
        return _ANY_BYTE - _byte_set(
            _parser.LITERAL, ord("\n") if opcode is _parser.ANY else value, flags
        )
    if opcode is _parser.IN:
        is_negated = value[0][0] is _parser.NEGATE
        members = frozenset().union(
            *(_byte_set(*item, flags) for item in value[is_negated:])
        )
        return _ANY_BYTE - members if is_negated else members
    raise ValueError(f"A pattern may not use {str(opcode).lower()} ({value})")


def _determinise(
    nfa: _NFA, start: int, final_nodes: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list(
        {allowed for moves in nfa.moves for allowed, _ in moves} | {_ANY_BYTE}
    )
    membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure({start})]
    state_ids, table = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for node in subset for move in nfa.moves[node]]
        targets = [
            nfa.closure({dst for allowed, dst in moves if byte in allowed})
            for byte in representatives.tolist()
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need more than {_MAX_STATES} states; use fewer counted repeats"
            )
        table.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << index for index, final in enumerate(final_nodes) if final in subset)
        for subset in subsets
    ]
    return byte_classes, np.array(table), np.array(accepts, np.int64)


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm: split blocks until their states transition to the same blocks."""
    blocks, num_blocks = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[table]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            break
        num_blocks = len(representatives)
    retained_states = np.sort(representatives)
    new_state_ids = np.searchsorted(retained_states, representatives)[blocks]
    return new_state_ids[table[retained_states]], accepts[retained_states]
