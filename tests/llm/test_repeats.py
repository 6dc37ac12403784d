import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.kernels.suffixes import (
    HASH_BASES,
    PrefixHashes,
    SuffixSorter,
    merge_sort,
)
from tallyflow.llm.queries import repeated_bytes_report
from tallyflow.llm.repeats import drop_repeated_passages, remove_repeats
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_stored_rows,
)
from tests.support.rows import collect_sorted


def brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        result.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return sort_rows(result)


def listed(df) -> list[tuple]:
    rows = df.select("doc_id", "removed", "kept").collect()
    return sort_rows(
        (doc_id, list(map(tuple, removed_spans)), kept_bytes)
        for doc_id, removed_spans, kept_bytes in rows
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=70), min_size=1, max_size=5
    )
)
def test_merge_sort_sorts_each_row_and_is_stable(rows):
    keys = np.concatenate(rows)
    offsets = np.cumsum([0, *map(len, rows)])
    order = merge_sort(np.arange(len(keys)), offsets, lambda a, b: keys[a] < keys[b])
    assert (
        order.tolist()
        == np.lexsort((keys, np.repeat(offsets[1:], np.diff(offsets)))).tolist()
    )


def test_prefix_hashes_compute_longest_common_extension():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabdabcabcabc", np.uint8))
    assert hashes.common_extension(
        np.array([0, 0, 0, 1]), np.array([1, 3, 9, 10]), 7
    ).tolist() == [0, 5, 7, 7]


# With base 1, all anagrams collide.
@pytest.mark.parametrize("base", [HASH_BASES[0], 1])
def test_suffix_order_is_exact_despite_hash_collisions(base):
    text = bytes(random.Random(1).choices(b"ab", k=600))
    suffix_array, equals_next = SuffixSorter(
        np.frombuffer(text, np.uint8), 9, base
    ).sort(np.arange(592), np.array([0, 592]))
    windows = [text[i : i + 9] for i in suffix_array]
    assert windows == sorted(text[i : i + 9] for i in range(592))
    assert equals_next.tolist() == [
        a == b for a, b in zip(windows, [*windows[1:], None])
    ]


def test_removes_repeated_substrings(spark):
    rows = enumerate(
        ["1abcde2", "3abcde4bcde5", "zzzzzz", "yyyyy", "6ab", "cde7", "mnopé mnopè"], 1
    )
    assert listed(remove_repeats(documents(spark, rows), min_bytes=5)) == [
        (1, [(1, 6)], b"12"),
        (2, [(1, 6)], b"34bcde5"),
        (3, [(0, 6)], b""),
        (4, [], b"yyyyy"),
        (5, [], b"6ab"),
        (6, [], b"cde7"),
        (7, [(0, 5), (7, 12)], b"\xa9 \xa8"),
    ]


def test_edge_case_rows(spark):
    result_df = remove_repeats(documents(spark, edge_case_rows()))
    assert listed(result_df) == brute_force(edge_case_rows(), 200)
    assert_extra_columns_preserved(result_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_bytes", [12, 200])
def test_splitting_skewed_buckets_finds_all_repeats(spark, min_bytes):
    passages = [random_text(1, 12), random_text(2, 30), random_text(3, 90)]
    rows = [
        (
            n,
            f"{random_text(10 + n, 40)} {passages[n % 3]} {random_text(500 + n // 2, 40)}",
        )
        for n in range(90)
    ]
    rows += [(100 + n, random_text(4, 80)) for n in range(70)]
    assert listed(
        remove_repeats(documents(spark, rows), min_bytes, bucket_stretches=8)
    ) == brute_force(rows, min_bytes)


def test_empty_input(spark):
    assert listed(remove_repeats(documents(spark, []))) == []


def test_repeated_bytes_report_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, spans, kept_bytes in brute_force(read_stored_rows(data_dir), 200):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted(repeated_bytes_report(spark, data_dir)) == expected


def test_drop_repeated_passages_respects_character_boundaries(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    rows = [
        (1, "aé0123456789äb"),
        (2, "cũ0123456789öd"),
        (3, "stays é"),
        (4, None),
        (5, ""),
        (None, "0123456789"),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS kept", "2 AS removed")
    deduplicated_df = drop_repeated_passages(docs, min_bytes=10)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, ""),
        (1, "ab"),
        (2, "cd"),
        (3, "stays é"),
        (4, None),
        (5, ""),
    ]
