"""Test the prefix trie against a dictionary-based reference implementation. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyflow.llm import conversations
from tallyflow.llm.conversations import prefix_trie
from tallyflow.llm.kernels.centroids import subtree_sums
from tallyflow.session import session_settings
from tests.llm.corpora import sort_rows
from tests.support.rows import make_df, collect_sorted

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, convs):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in convs.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["depth", "member", "digest", "mass"], lit("extra"))
    )


def brute_force(convs):
    """Return the expected trie nodes and the digests of the conversation IDs that end at them."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, turns in sorted(convs.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        terminal_ids[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, num_tokens = ids_by_prefix[prefix], (
            len(prefix[-1][1].encode().split()) if prefix else 0
        )
        totals = (
            leaf_counts[prefix] + (not child_counts[prefix]),
            saved_tokens[prefix] + (len(ids) - 1) * num_tokens,
        )
        leaf_counts[prefix[:-1]] += totals[0]
        saved_tokens[prefix[:-1]] += totals[1]
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                child_counts[prefix],
                num_tokens,
                *totals,
            )
        )
    digests = {
        prefix: hashlib.sha256(",".join(ids).encode()).hexdigest()
        for prefix, ids in terminal_ids.items()
    }
    return sort_rows(nodes), sort_rows(
        (ids_by_prefix[prefix][0], len(prefix), digest)
        for prefix, digest in digests.items()
    )


def assert_equals_brute_force(spark, convs, **options):
    trie = prefix_trie(
        table(spark, convs), make_df(spark, zip(convs), "conv_id long"), **options
    )
    assert (
        collect_sorted(trie.nodes),
        collect_sorted(trie.end_digests()),
    ) == brute_force(convs)


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 50), st.integers(-9, 9)),
        min_size=1,
        max_size=40,
    )
)
def test_subtree_sums_on_random_forests(nodes):
    parents = np.array(
        [max(node - parent_offset, 0) for node, (parent_offset, *_) in enumerate(nodes)]
    )
    node_values = np.array(nodes)[:, 1:]
    expected = node_values.copy()
    for node in reversed(range(len(nodes))):
        expected[parents[node]] += expected[node] * (parents[node] != node)
    assert np.array_equal(subtree_sums(parents, expected[:, 0], node_values), expected)


def test_small_trie_matches_hand_computed_result(spark):
    hello = ("user", "hello there")
    reply = ("assistant", "how can I help")
    turns = table(
        spark,
        {
            5: [hello, reply],
            7: [hello, reply, ("user", "bye")],
            3: [hello],
            9: [("user", "hi")],
        },
    )
    trie = prefix_trie(turns)
    assert collect_sorted(trie.with_turns(turns)) == [
        (3, 0, None, 4, 2, 0, 2, 8, None, None),
        (3, 1, 3, 3, 1, 2, 1, 8, *hello),
        (5, 2, 3, 2, 1, 4, 1, 4, *reply),
        (7, 3, 5, 1, 0, 1, 1, 0, "user", "bye"),
        (9, 1, 3, 1, 0, 1, 1, 0, "user", "hi"),
    ]
    assert collect_sorted(trie.ends()) == [(3, 3, 1), (5, 5, 2), (7, 7, 3), (9, 9, 1)]


@pytest.mark.parametrize("is_large", [False, True])
def test_branching_conversations_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    turns = [
        ("user", "a b"),
        ("use", "ra b"),
        ("user", None),
        (None, ""),
        ("", " \t\x0b"),
        ("bot", "x\xa0y\nz ü"),
    ]
    convs = {
        7919 * i: rng.choices(turns, [9, 1, 2, 1, 1, 4], k=rng.randrange(7))
        for i in range(-40, 80)
    }
    convs |= {conv_id: turns[:4] for conv_id in range(1, 70)} | {
        100: rng.choices(turns, k=90)
    }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_equals_brute_force(
            spark, convs, component_nodes=40 if is_large else 2048
        )


def test_long_conversation_requires_few_splits(spark, monkeypatch):
    split_calls = []
    original_split = conversations._split
    monkeypatch.setattr(
        conversations,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    turn = ("user", "and again")
    assert_equals_brute_force(
        spark,
        {2: [turn] * 800, 1: [*[turn] * 500, ("user", "stop")]},
        component_nodes=150,
    )
    assert len(split_calls) <= 4


def test_edge_case_rows(spark):
    long_text = "word " * 500_000
    rows = [
        (1, None, "a", long_text),
        (1, 0, "b", "x"),
        (1, 0, "b", "x"),
        (1, 0, "c", "y"),
        (None, 0, "a", "no one's"),
    ]
    rows += [
        (2, -4, "a", long_text),
        (2, 8, "c", "y"),
        (2, 8, "b", "x"),
        (2, 8, "b", "x"),
        (3, 0, "a", f"{long_text}!"),
    ]
    nodes = prefix_trie(make_df(spark, rows, TURN_SCHEMA)).nodes
    assert collect_sorted(nodes, "conv_id", "depth", "n_convs", "saved_tokens") == [
        (1, 0, 3, 500_003),
        (1, 1, 2, 500_003),
        (1, 2, 2, 3),
        (1, 3, 2, 2),
        (1, 4, 2, 1),
        (3, 1, 1, 0),
    ]


@pytest.mark.parametrize("talks", [{}, {4: [], 10: []}])
def test_no_turns_yields_at_most_a_root_node(spark, talks):
    assert_equals_brute_force(spark, talks)


def test_reuse_finds_longest_prefix_shared_with_earlier_conversation(spark):
    rng = random.Random(8)
    turns = [("user", "hello there"), ("user", ""), ("assistant", "how can I help")]
    convs = {
        conv_id: rng.choices(turns, k=rng.randrange(6))
        for conv_id in rng.sample(range(-50, 500), 80)
    }
    first_id_by_prefix, expected = {}, []
    for conv_id, conv in sorted(convs.items()):
        prefixes, token_counts = [tuple(conv[: n + 1]) for n in range(len(conv))], [
            len(text.split()) for _, text in conv
        ]
        cached_turns = sum(prefix in first_id_by_prefix for prefix in prefixes)
        source_id = first_id_by_prefix.get(tuple(conv[:cached_turns]))
        expected.append(
            (
                conv_id,
                len(conv),
                sum(token_counts),
                cached_turns,
                sum(token_counts[:cached_turns]),
                source_id,
            )
        )
        first_id_by_prefix = dict.fromkeys(prefixes, conv_id) | first_id_by_prefix

    trie = prefix_trie(table(spark, convs), make_df(spark, zip(convs), "conv_id long"))
    assert collect_sorted(trie.reuse()) == expected
    assert collect_sorted(trie.nodes.filter("depth = 0"), "saved_tokens") == [
        (sum(row[4] for row in expected),)
    ]
