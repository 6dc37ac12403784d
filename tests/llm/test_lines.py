from collections import defaultdict

import numpy as np
import pytest

from tallyflow.llm.kernels.perfect_hash import PerfectHash
from tallyflow.llm.lines import drop_shared_lines
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
)
from tests.support.rows import collect_sorted

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


@pytest.fixture(params=["probed in place", "probed at the shards"])
def either_way(request):
    if request.param == "probed at the shards":
        request.getfixturevalue("as_if_large")


def brute_force(rows: list[tuple], min_documents: int = 2) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    split_docs = [(doc_id, text, (text or "").split("\n")) for doc_id, text in rows]
    for doc_id, _, lines in split_docs:
        for line in lines:
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    min_id_by_line = {
        line: min(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    result = []
    for doc_id, text, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if min_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).permutation(10**6)[:count] - 500_000
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes + perfect_hash.ranks.nbytes <= 100 + count * 6 / 8


@pytest.mark.usefixtures("either_way")
def test_keeps_shared_lines_only_in_first_document(spark):
    rows = [
        (2, "ten chars!\nten chars!\nnine char\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé"),
        (3, " \tTEN CHARS!\r\nnine char\n\néééééééééé\nééééééééé\nten chars!"),
        (4, "ten chars!"),
        (5, "\u00a0ten chars!\n"),
    ]
    assert collect_sorted(drop_shared_lines(documents(spark, rows)), *COLUMNS) == [
        (2, rows[0][1], 5, 0),
        (3, "nine char\n\néééééééééé\nééééééééé", 6, 2),
        (4, "", 1, 1),
        (5, rows[3][1], 2, 0),
    ]


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("min_documents", [2, 3])
def test_edge_case_rows_and_hot_key_across_many_shards(spark, min_documents):
    rows = edge_case_rows() + [
        (100 + n, f"{random_text(n, 9)}\nall rights reserved\n{random_text(n // 2, 9)}")
        for n in range(300)
    ]
    result = drop_shared_lines(
        documents(spark, rows), min_documents=min_documents, shard_keys=16
    )
    assert collect_sorted(result, *COLUMNS) == brute_force(rows, min_documents)
    assert_extra_columns_preserved(result)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("rows", [[], [(1, "nothing is shared here")]])
def test_no_shared_lines(spark, rows):
    assert collect_sorted(
        drop_shared_lines(documents(spark, rows)), *COLUMNS
    ) == brute_force(rows)
