"""Toxicity scoring with a classifier trained on confirmed toxic examples and unlabelled text.

Moderation yields reports of toxic texts, but seldom reliable negative labels. Non-negative positive-unlabelled
(PU) learning needs no negatives, only the class prior: the fraction of toxic texts in the corpus.

Spark counts terms across all documents and selects those that are markedly more common among the positives. A linear
model over these terms is fitted to two bounded samples with numpy, and then scores each full text without a shuffle.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, expr, lit

from tallyflow.functions.columns import ColumnOrName
from tallyflow.llm.batches import map_batches, map_texts, text_or_empty, text_slices
from tallyflow.llm.joins import bounded_sample, find_skewed_groups
from tallyflow.llm.kernels.pu_learning import Examples, fit, sigmoid
from tallyflow.llm.kernels.ragged import flatten_lists, element_row_indices, to_lists
from tallyflow.llm.kernels.terms import Terms
from tallyflow.operators.joins import broadcast_if_fits, estimate_row_bytes
from tallyflow.workspace import materialize

logger = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.7

# Feature selection thresholds: a term's likelihood-ratio statistic and its lift (rate in positives / overall rate).
_MIN_EVIDENCE = 11
_MIN_LIFT = 3
_PENALTY = 1e-6
_PASSAGE_WORDS = 400
_MIN_PRIOR = 1e-4
_ROLE_COLUMNS = ("is_unlabelled", "is_positive")
_FLAG_COLUMNS = ("is_positive", "is_sampled")


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier whose `weights` hold one coefficient for each of the `terms`, followed by the bias."""

    terms: list[str]
    weights: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the text's maximum passage score, from 0 to 1, so that length cannot dilute toxic content.

        The score depends only on the text. Empty or null text is scored from the bias alone.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            passages, text_offsets = Terms(texts).passages(
                pa.array(self.terms, pa.string()), _PASSAGE_WORDS
            )
            return pa.array(
                sigmoid(
                    np.maximum.reduceat(passages.margins(self.weights), text_offsets)
                )
            )

        return map_texts(score_texts, "double", text)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 30_000,
    max_terms: int | None = None,
    text: str = "text",
) -> ToxicityModel:
    """Train a classifier with the `doc_id` values in `confirmed` as positives and all `docs` as unlabelled data.

    `prior` is the fraction of toxic texts in `docs`. Terms are selected by their counts across all documents, and every
    qualifying term is used unless `max_terms` truncates the list, which logs a warning. The weights are fitted on
    up to `max_positives` and `max_unlabelled` ids, sampled by hash for reproducibility.

    Null text is treated as empty, rows with a null id are counted but not sampled, and duplicate ids are counted and
    sampled once. If there are no documents, positives or discriminative terms, a warning is logged and every text
    scores the prior, capped at 0.5.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1")
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    sample = _draw_samples(docs, confirmed, max_positives, max_unlabelled, text)
    corpus = _flag_documents(docs, confirmed, sample, text)
    doc_counts = corpus.agg(count_if("is_positive"), count("*")).first()
    # A term's lift cannot exceed `1 / prior`.
    terms = (
        _select_discriminative_terms(corpus, *doc_counts, min(_MIN_LIFT, prior**-0.5))
        if all(doc_counts)
        else []
    )
    if max_terms is not None and len(terms) > max_terms:
        logger.warning(
            "max_terms keeps %d of the %d terms that passed the evidence test",
            max_terms,
            len(terms),
        )
        terms = terms[:max_terms]
    if not terms:
        logger.warning(
            "No term sets the %d confirmed texts apart, so the model will flag nothing",
            doc_counts[0],
        )
        return ToxicityModel([], np.array([min(np.log(prior / (1 - prior)), 0)]))

    features = map_texts(
        lambda texts: _extract_features(texts, terms),
        "array<struct<term: int, value: float>>",
        "text",
    )
    table = (
        sample.withColumn("features", features).drop("text").toArrow().sort_by("doc_id")
    )
    unlabelled, positive = (
        _examples(table["features"].filter(table[role])) for role in _ROLE_COLUMNS
    )
    return ToxicityModel(terms, fit(positive, unlabelled, prior, len(terms), _PENALTY))


def train_from_labels(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    """Run `train_toxicity` from a labelled random sample with columns `doc_id` and `toxic` (0, 1 or null).

    Rows labelled 0 are only used to estimate the prior, not as negative examples.
    """
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0]
    return train_toxicity(docs, labels.filter(is_toxic), prior or 0, **options)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose full text scores below `threshold`, preserving columns and duplicates. `docs` may be empty."""
    return docs.filter(model.score(text) < threshold)


def _draw_samples(
    docs: DataFrame,
    confirmed: DataFrame,
    max_positives: int,
    max_unlabelled: int,
    text: str,
) -> DataFrame:
    ids = docs.select("doc_id").dropna()
    positives = bounded_sample(
        ids.join(confirmed.select("doc_id"), "doc_id", "semi"), "doc_id", max_positives
    )
    unlabelled = bounded_sample(ids, "doc_id", max_unlabelled)
    sampled_ids = positives.withColumn("is_known", lit(True)).union(
        unlabelled.withColumn("is_known", lit(False))
    )
    roles = sampled_ids.groupBy("doc_id").agg(
        expr("any(is_known) AS is_positive"), expr("any(NOT is_known) AS is_unlabelled")
    )
    # The two sample limits bound the size of this broadcast.
    texts = docs.select("doc_id", text_or_empty(text).alias("text")).join(
        broadcast(materialize(roles)), "doc_id"
    )
    return materialize(texts.groupBy(*roles.columns).agg(F.min("text").alias("text")))


def _flag_documents(
    docs: DataFrame, confirmed: DataFrame, sample: DataFrame, text: str
) -> DataFrame:
    """Deduplicate by non-null id, keeping the minimum `text`, and add the `is_positive` and `is_sampled` flags."""

    def get_distinct_ids(df: DataFrame) -> DataFrame:
        ids = df.select("doc_id").distinct()
        return broadcast_if_fits(ids, ids.count() * estimate_row_bytes(2))

    texts = docs.select("doc_id", text_or_empty(text).alias("text"))
    if (
        duplicate_groups := find_skewed_groups(
            docs.select("doc_id").dropna(), "doc_id", 1
        )
    ) is not None:
        duplicate_ids = get_distinct_ids(duplicate_groups)
        deduplicated = (
            texts.join(duplicate_ids, "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"))
        )
        texts = texts.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)
    for flag, df in zip(_FLAG_COLUMNS, (confirmed, sample)):
        texts = texts.join(
            get_distinct_ids(df).withColumn(flag, lit(True)), "doc_id", "left"
        )
    return texts.select("text", *_FLAG_COLUMNS).fillna(False)


def _select_discriminative_terms(
    corpus: DataFrame, num_positives: int, num_unlabelled: int, min_lift: float
) -> list[str]:
    """Return the terms significantly overrepresented in positives, by descending likelihood-ratio statistic."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[list]:
        for row_slice in text_slices(batch["text"]):
            flags = (
                batch[flag][row_slice].to_numpy(zero_copy_only=False)
                for flag in _FLAG_COLUMNS
            )
            yield Terms(batch["text"][row_slice]).document_counts(*flags)

    counts = map_batches(
        corpus,
        count_terms,
        "term string, unlabelled long, positives long, sampled long",
    )
    rates = counts.groupBy("term").agg(
        (F.sum("positives") / (num_positives + 1)).alias("p"),
        ((F.sum("unlabelled") + 1) / (num_unlabelled + 2)).alias("u"),
        F.sum("sampled").alias("sampled"),
    )
    lr_statistic = (
        2 * num_positives * expr("p * ln(p / u) + (1 - p) * ln((1 - p) / (1 - u))")
    )
    significant_terms = rates.filter(
        (col("p") > min_lift * col("u")) & (lr_statistic >= _MIN_EVIDENCE)
    )
    # Terms absent from the samples would keep a weight of 0. Dropping them bounds what is collected to the driver.
    scored_terms = (
        significant_terms.filter("sampled > 0").select(-lr_statistic, "term").collect()
    )
    return [term for _, term in sorted(scored_terms)]


def _extract_features(texts: pa.Array, terms: list[str]) -> pa.Array:
    examples = Terms(texts).examples(pa.array(terms))
    columns = [examples.features.astype(np.int32), examples.values.astype(np.float32)]
    offsets = np.searchsorted(examples.rows, np.arange(len(texts) + 1))
    return to_lists(pa.StructArray.from_arrays(columns, ["term", "value"]), offsets)


def _examples(feature_lists: pa.ChunkedArray) -> Examples:
    entries, offsets = flatten_lists(feature_lists.combine_chunks())
    return Examples(
        element_row_indices(offsets),
        *(column.to_numpy() for column in entries.flatten()),
        len(feature_lists),
    )
