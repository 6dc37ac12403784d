from collections import Counter

import pyarrow as pa
import pytest

from tallyflow.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
)
from tests.support.rows import make_df, collect_sorted


def generalised_jaccard(first: str, second: str) -> float:
    a = Counter(first.lower().split())
    b = Counter(second.lower().split())
    return (a & b).total() / (a | b).total()


def test_fingerprint_similarity_approximates_weighted_jaccard(spark):
    pairs = [
        ("a a a a b", "a b b b b"),
        ("a " * 100, "a " * 30),
        ("a b c", "C B A"),
        ("a b", "c d"),
        (random_text(1, 300), random_text(1, 200)),
        (random_text(2, 500), random_text(3, 500)),
    ]
    num_samples = 4000
    rows = [
        (i, *fingerprint_texts(pa.array(pair), num_samples).to_pylist())
        for i, pair in enumerate(pairs)
    ]
    estimates = make_df(spark, rows, "id int, a string, b string").select(
        "id", fingerprint_similarity("a", "b")
    )
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert [estimate for _, estimate in collect_sorted(estimates)] == pytest.approx(
        expected, abs=4 * 0.5 / num_samples**0.5
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    result = with_fingerprints(documents(spark, edge_case_rows()))
    expected = [
        (doc_id, fingerprint_texts(pa.array([text or ""]), 64)[0].as_py())
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted(result, "doc_id", "fingerprint") == sort_rows(expected)
    assert [doc_id for doc_id, fingerprint in expected if fingerprint == "0" * 512] == [
        1,
        2,
        3,
        None,
    ]
    assert_extra_columns_preserved(result)


def test_long_text_is_not_truncated():
    prefix = random_text(1, 50_000)
    first, second = fingerprint_texts(
        pa.array([prefix, prefix + " tail" * 50_000]), 64
    ).to_pylist()
    assert (
        16 < sum(first[i : i + 8] == second[i : i + 8] for i in range(0, 512, 8)) < 48
    )


def test_null_fingerprints_and_empty_input(spark):
    pairs = make_df(
        spark,
        [(None, "0" * 8), ("0" * 8, None), ("0" * 8, "0" * 8)],
        "a string, b string",
    )
    assert collect_sorted(pairs.select(fingerprint_similarity("a", "b"))) == [
        (None,),
        (None,),
        (1.0,),
    ]
    assert collect_sorted(with_fingerprints(documents(spark, []))) == []
