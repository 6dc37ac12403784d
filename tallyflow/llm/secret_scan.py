"""Detect and mask credentials using a single deterministic finite automaton (DFA) compiled from all rules.

The DFA scans each batch's bytes once in reverse, so it accepts exactly at the positions where a rule's match
starts. Only the matches are then scanned forwards to find their ends. No shuffle is required, and the time
per byte is independent of the number of rules.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.llm.batches import map_texts, preserve_nulls
from tallyflow.llm.kernels.automata import SEPARATOR, compile_patterns
from tallyflow.llm.kernels.ragged import flatten_bytes, to_lists


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches `context` followed by `secret`, both regular expressions over bytes.

    Matches are leftmost-longest and non-overlapping within a rule. Those whose secret is shorter than
    `min_length` bytes are then discarded.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n ]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 32),
    Rule(
        "service_token",
        r"(gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_)[A-Za-z0-9_-]+",
        24,
    ),
    Rule(
        "bearer", r"[A-Za-z0-9+/_.=~-]+", 16, r"(?i:authorization: *(bearer|basic) +)"
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SPAN_FIELDS = ("kind", "start", "secret_start", "end")
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, secret_start: long, end: long>>"
)
# Bit flags that a per-rule DFA reports for its full pattern and its context pattern.
_WHOLE, _CONTEXT = 1, 2


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add a `secrets` column with each match's `kind`, `start`, `secret_start` and `end`, sorted by start, then rule.

    Positions are zero-based code point offsets with exclusive ends. Null or empty text produces an empty list.
    Rows are scanned independently, including duplicates. Other columns pass through, but `secrets` is overwritten.
    Each text is read in full by a single task, regardless of length. Empty input returns no rows.
    """
    return docs.withColumn(
        "secrets", map_texts(_get_scanner(tuple(rules)).spans, _SPANS_SCHEMA, text)
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
    text: str = "text",
) -> DataFrame:
    """Replace each secret with `mask`, keeping its context. Overlapping or adjacent secrets share one mask.

    All rows, null texts and other columns are preserved.
    """
    scanner = _get_scanner(tuple(rules))
    masked = map_texts(lambda texts: scanner.mask(texts, mask), "string", text)
    return docs.withColumn(text, preserve_nulls(text, masked))


@lru_cache(maxsize=8)
def _get_scanner(rules: tuple[Rule, ...]) -> "SecretScanner":
    return SecretScanner(rules)


class SecretScanner:
    """Finds and masks secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._rules = rules
        self._combined = compile_patterns(patterns, anywhere=True, backwards=True)
        self._forwards = [
            compile_patterns([pattern, rule.context])
            for pattern, rule in zip(patterns, rules)
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the match spans for each text."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_idx, *secret_bounds = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4).T
        )
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]

        byte_positions = np.stack([text_starts, starts, *secret_bounds])
        char_positions = byte_positions - np.searchsorted(
            np.flatnonzero(data >> 6 == 0b10), byte_positions
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_idx
        )
        spans = pa.StructArray.from_arrays(
            [kinds, *(char_positions[1:] - char_positions[0])], _SPAN_FIELDS
        )
        return to_lists(spans, np.searchsorted(starts, offsets))

    def mask(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return the texts with their secrets replaced by `mask`."""
        spans = self.spans(texts).to_pylist()
        return pa.array(
            [
                _mask_spans(text, matches, mask)
                for text, matches in zip(texts.to_pylist(), spans)
            ],
            pa.string(),
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, rule index, secret start, end) for each match, with positions as byte offsets."""
        states = self._combined.scan(data[::-1].copy())[::-1]
        starts = np.flatnonzero((self._combined.accepts != 0)[states])
        rule_flags = self._combined.accepts[states[starts]]
        for rule_idx, (rule, forward_dfa) in enumerate(
            zip(self._rules, self._forwards)
        ):
            rule_starts, end = starts[rule_flags >> rule_idx & 1 == 1], 0
            while len(rule_starts := rule_starts[np.searchsorted(rule_starts, end) :]):
                start = int(rule_starts[0])
                rule_starts = rule_starts[1:]
                ends = forward_dfa.longest_matches(data.data, start)
                end = max(
                    position for flags, position in ends.items() if flags & _WHOLE
                )
                context_ends = (
                    position
                    for flags, position in ends.items()
                    if flags & _CONTEXT and position < end
                )
                secret_start = max(context_ends, default=start)
                if end - secret_start >= rule.min_length:
                    yield start, rule_idx, secret_start, end


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted((span["secret_start"], span["end"]) for span in spans):
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
