"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.kernels.automata import compile_patterns
from tallyflow.llm.queries import secret_report
from tallyflow.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)
from tests.support.rows import collect_sorted

FRAGMENTS = (
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "to\u212aen",
        "AKIA",
        "Z9" * 7,
        "ab12" * 3,
        "ghp_",
    ),
    *(
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "é",
        "\U0001f600",
        "x",
        "-",
        "eyJa.",
        "Authorization: Bearer ",
    ),
)


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(DEFAULT_RULES)


def scan_with_regex(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    spans = [
        (rule.kind, match.start(), match.start("secret"), match.end())
        for rule in rules
        for match in re.finditer(
            f"(?:{rule.context})(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in scanner.spans(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_single_pass_scan_matches_per_rule_regexes(scanner, texts):
    assert scan(scanner, texts) == [scan_with_regex(text) for text in texts]


def test_discarded_match_still_consumes_input(scanner):
    texts = ["token=token: abcdefgh", "é token: abcdefgh", "token=abcde"]
    assert scan(scanner, texts) == [[], [("assign", 2, 9, 17)], []]


def test_matches_can_span_scan_lanes_but_not_texts(scanner):
    texts = [
        "x" * 1000 + "secret" + " " * 5000 + "=" + "a" * 7000,
        "a" * 12,
        "a" * 12,
        "token=",
        "abcdefgh",
    ]
    assert scan(scanner, texts) == [
        [("assign", 1000, 6007, 13007), ("hex", 6007, 6007, 13007)],
        [],
        [],
        [],
        [],
    ]


def test_automaton_is_minimal():
    automaton = compile_patterns(["abb", "a[bc]b|abb"], anywhere=True)
    assert len(automaton.accepts) == 6
    assert automaton.accepts[
        automaton.scan(np.frombuffer(b"abbacb", np.uint8))
    ].tolist() == [0, 0, 3, 0, 0, 2]


@pytest.mark.parametrize("pattern", [r"a\b", r"(a)\1", r"a(?=b)", r"a+?", r"^a"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="may not use"):
        compile_patterns([pattern])


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), (20, "é" * 300_000 + " AKIA" + "A1" * 8)]
    rows += [(21, "password = 'hunter22'"), (21, "token:hunter22")]
    result_df = find_secrets(documents(spark, rows))
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in result_df.select("doc_id", "secrets").collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, scan_with_regex(text)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(result_df)
    assert collect_sorted(find_secrets(documents(spark, []))) == []


def test_masking_preserves_surrounding_text(spark):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    rows = [
        (1, f'ü token = "{"ab12" * 8}", AKIA{"B" * 16}.'),
        (2, None),
        (3, "clean"),
        (4, private_key),
    ]
    assert collect_sorted(mask_secrets(documents(spark, rows)), "doc_id", "text") == [
        (1, 'ü token = "[SECRET]", [SECRET].'),
        (2, None),
        (3, "clean"),
        (4, "[SECRET]"),
    ]


def test_secret_report_matches_regex_reference(spark, data_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        base_spans, all_spans = (
            scan_with_regex(text, rules) for rules in (BASE_RULES, DEFAULT_RULES)
        )
        serialized = [
            ",".join(f"{kind}:{start}:{end}" for kind, start, _, end in spans)
            for spans in (base_spans, all_spans)
        ]
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    assert collect_sorted(secret_report(spark, data_dir)) == sort_rows(
        build_expected_row(*row) for row in read_stored_rows(data_dir)
    )


@pytest.mark.parametrize(
    "pattern",
    [
        r"\d",
        r"\D",
        r"\s",
        r"\S",
        r"\w",
        r"\W",
        r"[^\W_]",
        ".",
        "(?s).",
        "(?s)(?-s:.)",
        r"(?i)[^\da-c]",
    ],
)
def test_shorthand_classes_and_flags_match_same_bytes_as_re(pattern):
    automaton = compile_patterns([pattern])
    accepted = [bool(automaton.accepts[state]) for state in automaton.transitions[0]]
    assert accepted == [
        bool(re.match(pattern.encode(), bytes([byte]))) for byte in range(255)
    ] + [False]
