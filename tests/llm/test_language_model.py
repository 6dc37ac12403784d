import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm import cli, exchange, queries
from tallyflow.llm.kernels.ngrams import TokenBlock, good_turing_discounts
from tallyflow.llm.language_model import KatzModel, train_katz
from tallyflow.llm.tokenized import TokenizedTexts
from tallyflow.session import session_settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_stored_rows,
)
from tests.support.rows import collect_sorted

BEGIN, END = "begin", "end"
SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order, cutoff=5):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        self.ratios = [self.discount_ratios(length, cutoff) for length in range(order)]
        self.distribution, self.weight = cache(self.distribution), cache(self.weight)

    def events(self, text):
        words = [
            *[BEGIN] * (self.order - 1),
            *(text or "").encode().lower().split(),
            END,
        ]
        return [
            (tuple(words[i - self.order + 1 : i]), words[i])
            for i in range(self.order - 1, len(words))
        ]

    def discount_ratios(self, length, cutoff):
        n = Counter(
            c
            for history, counts in self.followers.items()
            if len(history) == length
            for c in counts.values()
        )
        if n[1] in (0, (cutoff + 1) * n[cutoff + 1]):
            return {}
        correction = (cutoff + 1) * n[cutoff + 1] / n[1]
        ratios = {
            r: ((r + 1) * n[r + 1] / n[r] / r - correction) / (1 - correction)
            for r in range(1, cutoff + 1)
            if n[r]
        }
        return {r: ratio for r, ratio in ratios.items() if 1e-12 < ratio < 1 - 1e-12}

    def distribution(self, history):
        counts = self.followers[history]
        discounted = {
            word: count * self.ratios[len(history)].get(count, 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, history):
        seen_probs = self.distribution(history)
        lower_order_mass = (
            math.fsum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.distribution(history):
            return self.distribution(history)[word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, rows):
        counts = self.followers[()]
        base_total = counts.total() + 0.1 * (len(counts) + 1)
        for doc_id, text in rows:
            ngrams = self.events(text)
            base_score = sum(
                math.log10((counts[word] + 0.1) / base_total) for _, word in ngrams
            )
            score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
            yield doc_id, len(ngrams), sum(
                word in counts for _, word in ngrams
            ), base_score, score


def assert_scores(result, expected):
    actual, expected = collect_sorted(result, *SCORE_COLUMNS), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def make_skewed_texts(seed, num_texts, vocab_size):
    """Generate synthetic texts with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(vocab_size)]
    weights = [1 / (rank + 1) ** 1.5 for rank in range(vocab_size)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(30)))
        for _ in range(num_texts)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300)), max_size=20),
    st.data(),
)
def test_pack_unpack_round_trip(rows, data):
    offsets = sorted(
        [0, len(rows), *data.draw(st.lists(st.integers(0, len(rows)), max_size=4))]
    )
    actual, actual_offsets = exchange.unpack(
        exchange.pack(np.array(rows, np.int64).reshape(-1, 2), offsets), 2
    )
    assert (list(map(tuple, actual.tolist())), actual_offsets.tolist()) == (
        rows,
        offsets,
    )


@given(
    st.lists(
        st.lists(st.text("abA \n", max_size=12), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_joined_blocks_preserve_tokens_and_sort_vocabulary_by_frequency(batches):
    block = TokenBlock.joined([TokenBlock.of(pa.array(texts)) for texts in batches])
    assert np.array_equal(
        block.tokens, TokenBlock.of(pa.array(sum(batches, []))).tokens
    )
    assert (
        len(set(block.words)) == len(block.words)
        and (np.diff(np.bincount(block.places)[1:]) <= 0).all()
    )


def test_frequent_word_does_not_skew_shards():
    keys = np.column_stack([np.full(90_000, 7), np.maximum(np.arange(90_000), 30_000)])
    distinct = exchange.DistinctKeys(keys, 20)
    assert np.array_equal(distinct.keys[distinct.places], keys)
    assert np.diff(distinct.offsets).max() < 1.1 * 60_000 / 20


def test_total_good_turing_discount_equals_singleton_count():
    frequencies = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42, 7: 500}
    discounts = good_turing_discounts(frequencies, 5)
    assert sum(
        discount * frequencies.get(count, 0) for count, discount in enumerate(discounts)
    ) == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
    assert not any(
        good_turing_discounts({1: 9}, 5)
        + good_turing_discounts({}, 5)
        + good_turing_discounts(frequencies, 0)
    )


@pytest.mark.parametrize(
    "order, is_large", [(1, False), (2, False), (3, True), (4, False)]
)
def test_scores_match_reference_model(spark, request, order, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    train_rows = [
        *edge_case_rows()[:-2],
        *enumerate(make_skewed_texts(1, 300, 400), 100),
    ]
    eval_rows = [
        *edge_case_rows(),
        *enumerate(make_skewed_texts(2, 60, 600), 100),
        (99, "W0 w1 É é"),
    ]
    with session_settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 5 if is_large else 10_000},
    ):
        model = train_katz(documents(spark, train_rows).repartition(7), order=order)
        result = model.score(documents(spark, eval_rows).repartition(7))
        assert_scores(
            result,
            ReferenceKatzModel([text for _, text in train_rows], order).scores(
                eval_rows
            ),
        )


def test_conditional_probabilities_sum_to_one(spark, tmp_path):
    texts = [*make_skewed_texts(3, 150, 60), *["always the same"] * 9]
    train_katz(documents(spark, enumerate(texts)), str(tmp_path / "model"), order=3)
    model = KatzModel.load(spark, str(tmp_path / "model"))
    reference = ReferenceKatzModel(texts, 3)
    counts = {
        tuple(row[:-1]): row[-1]
        for order in (1, 2, 3)
        for row in model.counts(order).collect()
    }
    histories = {
        tuple(row[:-2]): row[-2:]
        for order in (2, 3)
        for row in model.histories(order).collect()
    }
    histories[()] = model.total, model.unknown

    def probability(ngram):
        total, backoff = histories.get(ngram[:-1], (0, 1))
        if count := counts.get(ngram):
            return (count - model.losses[len(ngram) - 1][min(count, 6)]) / total
        return backoff * (probability(ngram[1:]) if len(ngram) > 1 else 1)

    vocabulary = [*(ngram for ngram in counts if len(ngram) == 1), ("unknown",)]
    assert len(histories) == len(reference.followers)
    for history in [*histories, ("unknown", 1)]:
        probs = [probability(history + word) for word in vocabulary]
        assert min(probs) > 0 and math.fsum(probs) == pytest.approx(1, abs=1e-13)


def test_text_longer_than_block_is_fully_counted_and_scored(spark):
    rows = [
        (1, f"{random_text(1, 500)} " * 2500 + "last"),
        (2, "last"),
        (3, random_text(1, 20)),
    ]
    docs = documents(spark, rows).coalesce(1)
    assert_scores(
        train_katz(docs).score(docs),
        ReferenceKatzModel([text for _, text in rows], 2).scores(rows),
    )


def test_incremental_training_matches_full_retraining(spark, tmp_path):
    old = list(enumerate(make_skewed_texts(4, 120, 40)))
    new = [*enumerate(make_skewed_texts(5, 150, 400)), (None, None), (7, "")]
    model = train_katz(
        documents(spark, old).drop("doc_id"), f"{tmp_path}/old", order=3, cutoff=3
    )
    documents(spark, new).write.parquet(f"{tmp_path}/texts")
    path_args = ["--input", f"{tmp_path}/texts", "--output", f"{tmp_path}/both"]
    cli.main(["train-language-model", "--extend", model.folder, *path_args])

    eval_rows = [*enumerate(make_skewed_texts(6, 40, 600)), (None, None)]
    texts = TokenizedTexts.of(documents(spark, eval_rows))
    reference = ReferenceKatzModel([text for _, text in old + new], 3, cutoff=3)
    assert_scores(
        KatzModel.load(spark, f"{tmp_path}/both").score(texts + texts),
        reference.scores(eval_rows * 2),
    )
    assert KatzModel.load(spark, model.folder) == model


def test_empty_tables(spark):
    model = train_katz(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert collect_sorted(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0, 0, 1)
    ]


def test_report_excludes_held_out_documents_from_training(spark, small_data_dir):
    rows = read_stored_rows(small_data_dir)
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out], 2
    )
    report = queries.language_model_scores(spark, small_data_dir)
    assert_scores(report, reference.scores(rows))
    num_tokens = reference.followers[()].total()
    assert collect_sorted(report.filter("held_out"), "doc_id", "train_tokens") == [
        (n, num_tokens) for n in sorted(held_out)
    ]
