"""Tests for the toxicity classifier. The insults in this file are made-up nonsense words."""

import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyflow.llm.joins import bounded_sample
from tallyflow.llm.kernels.pu_learning import Examples, fit, logistic_risks
from tallyflow.llm.queries import toxicity_scores
from tallyflow.llm.toxicity import drop_toxic, train_from_labels, train_toxicity
from tallyflow.sources.datasets import read_table, table_path
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    read_stored_rows,
)
from tests.support.rows import make_df, collect_sorted

INSULTS = ("zorbling", "Zorblings!", "quaffhead,")


def test_learns_from_few_positive_labels_and_no_negative_labels(spark):
    clean_rows = edge_case_rows() + [(100 + n, random_text(n, 50)) for n in range(450)]
    toxic_rows = [
        (1000 + n, f"{random_text(-n, 50)} {INSULTS[n % 3]}") for n in range(90)
    ]
    toxic_rows.append((2000, " ".join([random_text(0, 50_000), *INSULTS * 4])))
    docs = documents(spark, clean_rows + toxic_rows)
    positives_df = make_df(
        spark,
        [(1000 + n % 45,) for n in range(60)] + [(None,), (99_999,)],
        "doc_id long",
    )
    filtered_df = drop_toxic(
        docs, train_toxicity(docs, positives_df, prior=91 / 557, max_unlabelled=400)
    )
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
    assert_extra_columns_preserved(filtered_df)


def dense_features(words: list[str], terms: list[str]) -> list[float]:
    counts = Counter(
        term
        for word in words
        for term in {f"{word} "[:prefix_len] for prefix_len in (4, 5, 6, 7, None)}
    )
    return [
        *(
            counts[term] and counts[term] / (counts[term] + len(words) / 25)
            for term in terms
        ),
        1,
    ]


def test_features_risk_and_scores_match_dense_reference(spark):
    def tokenize(text):
        cleaned_text = (text or "").translate(
            dict.fromkeys(map(ord, string.punctuation), " ")
        )
        return [word.decode().lower() for word in cleaned_text.encode().split()]

    def compute_risk(weights):
        positive_logits = feature_matrix[:30] @ weights
        unlabelled_logits = feature_matrix @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - 0.1 * np.logaddexp(0, positive_logits).mean()
        )
        return 0.1 * np.logaddexp(0, -positive_logits).mean() + max(negative_risk, 0)

    def compute_max_passage_score(words):
        num_passages = max(len(words) // 400, 1)
        passages = (
            words[n * len(words) // num_passages : (n + 1) * len(words) // num_passages]
            for n in range(num_passages)
        )
        return max(
            1 / (1 + np.exp(-model.weights @ dense_features(passage, model.terms)))
            for passage in passages
        )

    rows = [
        (n, f"{random_text(n, 10 + n % 30)} {INSULTS[n % 3] if n < 60 else ''}")
        for n in range(400)
    ]
    model = train_toxicity(
        documents(spark, rows), spark.range(30).toDF("doc_id"), prior=0.1
    )
    feature_matrix = np.array(
        [dense_features(tokenize(text), model.terms) for _, text in rows]
    )
    perturbations = np.random.default_rng(0).normal(0, 0.3, (200, len(model.weights)))
    assert (
        compute_risk(model.weights)
        < min(compute_risk(model.weights + delta) for delta in perturbations) + 1e-3
    )

    eval_rows = [
        *rows[50:70],
        (500, None),
        (501, f"{random_text(1, 999)} " * 300 + "quaffhead " * 9),
    ]
    actual = collect_sorted(documents(spark, eval_rows).select("doc_id", model.score()))
    assert actual == [
        (doc_id, pytest.approx(compute_max_passage_score(tokenize(text))))
        for doc_id, text in eval_rows
    ]


def test_term_selection_uses_counts_from_all_documents(spark):
    rows = [(n, "some zorb" if n < 10 else "some text") for n in range(200)] + [
        (0, "some zorb")
    ] * 500
    model = train_toxicity(
        documents(spark, rows),
        spark.range(10).toDF("doc_id"),
        0.05,
        2,
        max_unlabelled=2,
    )
    assert model.terms == ["zorb", "zorb "]


def test_large_lexicon_is_retained_and_truncation_is_logged(spark, caplog):
    lexicon = [f"{n:04}zorbling " for n in range(500)]
    docs = documents(
        spark, [(n, "".join(lexicon) if n < 10 else "some text") for n in range(200)]
    )
    positives_df = spark.range(10).toDF("doc_id")
    assert set(lexicon) <= set(train_toxicity(docs, positives_df, 0.05).terms)
    assert len(train_toxicity(docs, positives_df, 0.05, max_terms=100).terms) == 100
    assert "keeps 100 of the 2500 terms" in caplog.text


def test_duplicates_do_not_displace_other_rows_in_bounded_sample(spark):
    ids_df = spark.range(100)
    with_duplicates_df = ids_df.union(spark.range(50).selectExpr("7L AS id"))
    assert collect_sorted(
        bounded_sample(with_duplicates_df, "id", 100)
    ) == collect_sorted(ids_df)


def test_negative_class_risk_stays_non_negative():
    # Each positive example has a unique feature, so the uncorrected risk is unbounded below.
    positive = Examples(np.arange(20), np.arange(20), np.ones(20), 20)
    unlabelled = Examples(np.arange(100), np.full(100, 20), np.ones(100), 100)
    weights = fit(positive, unlabelled, prior=0.3, features=21, penalty=0)
    assert logistic_risks(weights, positive, unlabelled, 0.3)[1] == pytest.approx(
        0, abs=0.02
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None)], [(4, 0)], [(1, 1)], [(4, 1), (4, 1), (None, 1)]]
)
def test_drops_nothing_when_labels_are_insufficient(spark, labels, caplog):
    docs = documents(spark, edge_case_rows()[:6])
    model = train_from_labels(docs, make_df(spark, labels, "doc_id long, toxic int"))
    assert drop_toxic(docs, model).count() == 6 and "will flag nothing" in caplog.text


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_sorted(
            drop_toxic(
                docs,
                train_from_labels(
                    docs, make_df(spark, [(1, 1)], "doc_id long, toxic int")
                ),
            )
        )
        == []
    )


def test_held_out_accuracy(spark, large_data_dir):
    labels = dict(read_stored_rows(large_data_dir, "labels", ("doc_id", "toxic")))
    scores = toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in scores
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "documents").write.parquet(
        table_path(str(tmp_path), "documents")
    )
    flip_held_out_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        toxicity_scores(spark, data_dir)
    )
