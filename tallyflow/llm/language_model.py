"""Score texts with an n-gram language model that uses Katz backoff.

The probability of a word seen after a history is its Good-Turing discounted count divided by the history's total.
For an unseen word, it is the history's backoff weight times the word's lower-order probability. The weights
redistribute exactly the discounted mass, so for every history the probabilities of all words, the end token and the
unknown word sum to 1. If a history has no discounted mass, its total is incremented by one to reserve some.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Words are identified by a 62-bit
hash. N-grams are not pruned. A model is a folder of Parquet tables, none of which has to fit on a single machine:

    counts/order=N      word_1 ... word_N, count
    histories/order=N   word_1 ... word_N-1, total, backoff
    codebook            word, count: the frequent words, which the tables above encode by rank
    summary             one row with the totals and the discounts, written last
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, least, lit, log2

from tallyflow.llm.batches import map_arrays, map_groups
from tallyflow.llm.exchange import (
    Batches,
    DistinctKeys,
    WeightedKeys,
    count_keys,
    lookup_keys,
    shard_count,
    unpack,
)
from tallyflow.llm.kernels.ngrams import (
    BOUNDARY,
    Codebook,
    apply_discounts,
    good_turing_discounts,
    build_ngrams,
)
from tallyflow.llm.tokenized import (
    TokenizedTexts,
    read_block,
    read_word_counts,
    iter_block_rows,
)
from tallyflow.operators.skew import HotKeys
from tallyflow.session import session_settings
from tallyflow.workspace import materialize, new_folder

DEFAULT_ORDER = 2
DEFAULT_CUTOFF = 5
DEFAULT_PSEUDO_COUNT = 0.1

# Maximum codebook size. The codebook is broadcast to every task and takes 8 bytes per word.
_CODEBOOK_WORDS = 1_000_000
# Approximate minimum size of a word plus its separator. Used only to size shards.
_BYTES_PER_TOKEN = 4

# Each step writes a table for the next one to read, so its shuffle files can be deleted as soon as it finishes.
_INTERMEDIATE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SUMMARY_SCHEMA = "tokens long, total long, unknown double, sizes array<long>, losses array<array<double>>"

# Pre-tokenize documents that are used for both training and scoring to avoid tokenizing them twice.
Texts = DataFrame | TokenizedTexts


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model. `sizes` and `losses` have one entry per order, starting at 1.

    Attributes:
        tokens: The number of training tokens.
        total: The denominator of the unigram probabilities.
        unknown: The unigram probability of an out-of-vocabulary word.
        sizes: The number of distinct n-grams.
        losses: The discount subtracted from each count, from 0 up to the first undiscounted count.
    """

    spark: SparkSession
    folder: str
    tokens: int
    total: int
    unknown: float
    sizes: Sequence[int]
    losses: Sequence[Sequence[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load the model that `train_katz` saved to `folder`."""
        return cls(
            spark,
            folder,
            *spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").first(),
        )

    @property
    def order(self) -> int:
        return len(self.sizes)

    @property
    def cutoff(self) -> int:
        return len(self.losses[0]) - 2

    def counts(self, order: int) -> DataFrame:
        return _read_ngram_table(
            self.spark, f"{self.folder}/counts/order={order}", order, "count long"
        )

    def histories(self, order: int) -> DataFrame:
        """Read the history totals and backoff weights for an order of 2 or higher."""
        return _read_ngram_table(
            self.spark,
            f"{self.folder}/histories/order={order}",
            order - 1,
            "total long, backoff double",
        )

    def extended(
        self, docs: Texts, folder: str | None = None, text: str = "text"
    ) -> "KatzModel":
        """Train incrementally on `docs` and save the result to a new `folder`. Earlier texts are not reread.

        Counts are merged, then the discounts and backoff weights are re-estimated, so the result scores like a
        model trained by `train_katz` on all texts at once. The current model is not modified.
        """
        texts = _tokenize_for_training(docs, text)
        folder = folder or new_folder(self.spark, "language-model")
        with session_settings(self.spark, _INTERMEDIATE_SPARK_CONF):
            _read_codebook(self.spark, self.folder).write.parquet(f"{folder}/codebook")
            codebook = _broadcast_codebook(self.spark, folder)

            def merge_counts(order: int) -> DataFrame:
                combined = _count_ngrams(texts, codebook, order).union(
                    self.counts(order)
                )
                return combined.groupBy(*_words(order)).agg(
                    F.sum("count").alias("count")
                )

            return _fit_model(self.spark, folder, merge_counts, self.order, self.cutoff)

    def score(
        self,
        docs: Texts,
        text: str = "text",
        pseudo_count: float = DEFAULT_PSEUDO_COUNT,
    ) -> DataFrame:
        """Return each row's `doc_id` and the log10 probability of its full text as `score`.

        `n_known` is how many of the `n_tokens` occur in the training data. `base_score` is a baseline: the unigram
        log10 probability with additive smoothing, where `pseudo_count` is added to every word and one unknown word.

        Null text is treated as empty and has only the end token. Rows are scored independently, even if their ids
        are null or duplicated. Other columns are dropped, and empty input returns no rows. A task holds about a
        million tokens in memory at a time, or a single text if it is longer.
        """
        texts = (
            docs if isinstance(docs, TokenizedTexts) else TokenizedTexts.of(docs, text)
        )
        codebook = _broadcast_codebook(self.spark, self.folder)
        num_shards = shard_count(texts.blocks, max(texts.tokens, *self.sizes))
        parts = [texts.blocks.drop("tokens")]
        with session_settings(self.spark, _INTERMEDIATE_SPARK_CONF):
            for order in range(1, self.order + 1):
                parts.append(
                    _lookup_ngrams(
                        texts, codebook, self.counts(order), order, order, num_shards
                    )
                )
                if order > 1:
                    parts.append(
                        _lookup_ngrams(
                            texts,
                            codebook,
                            self.histories(order),
                            order,
                            order - 1,
                            num_shards,
                        )
                    )
        indexed_parts = (
            part.withColumn("part", lit(part_index))
            for part_index, part in enumerate(parts)
        )
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            indexed_parts,
        )
        base_total = self.tokens + pseudo_count * (self.sizes[0] + 1)
        scorer = _BlockScorer(
            codebook,
            num_shards,
            self.total,
            self.unknown,
            self.losses,
            pseudo_count,
            base_total,
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = map_groups(combined, "block", scorer, schema, ["part", "shard"])
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def train_katz(
    docs: Texts,
    folder: str | None = None,
    order: int = DEFAULT_ORDER,
    cutoff: int = DEFAULT_CUTOFF,
    text: str = "text",
) -> KatzModel:
    """Train on the n-grams up to `order` in the full texts, and save the model to a new `folder` or a scratch folder.

    Counts up to `cutoff` are discounted. Null text is treated as empty, and rows are not deduplicated. With empty
    input, every token is unknown and has probability 1. Documents are read once and do not need a `doc_id`.
    """
    if order < 1 or cutoff < 0:
        raise ValueError("The order must be at least 1, and the cutoff at least 0")
    texts = _tokenize_for_training(docs, text)
    spark = texts.blocks.sparkSession
    folder = folder or new_folder(spark, "language-model")
    with session_settings(spark, _INTERMEDIATE_SPARK_CONF):
        hash_counts = materialize(
            _count_ngrams(texts, spark.sparkContext.broadcast(Codebook()), 1).toDF(
                "word", "count"
            )
        )
        _frequent_words(hash_counts).write.parquet(f"{folder}/codebook")
        codebook = _broadcast_codebook(spark, folder)
        word_code = map_arrays(
            lambda hashes: pa.array(codebook.value.shorten(hashes.to_numpy())),
            "long",
            "word",
        )
        unigrams = hash_counts.select(word_code.alias("word_1"), "count")
        return _fit_model(
            spark,
            folder,
            lambda n: _count_ngrams(texts, codebook, n) if n > 1 else unigrams,
            order,
            cutoff,
        )


def _tokenize_for_training(docs: Texts, text: str) -> TokenizedTexts:
    if isinstance(docs, TokenizedTexts):
        return docs
    return TokenizedTexts.of(
        docs.select(lit(None).alias("doc_id"), col(text).alias("text"))
    )


def _fit_model(
    spark: SparkSession,
    folder: str,
    get_counts: Callable[[int], DataFrame],
    order: int,
    cutoff: int,
) -> KatzModel:
    """Write the counts and derived backoff weights for each order, then write the summary."""
    get_counts(1).write.parquet(f"{folder}/counts/order=1")
    size, tokens, discounts, reserved_mass = _compute_discounts(
        _read_ngram_table(spark, f"{folder}/counts/order=1", 1, "count long"), cutoff
    )
    total = tokens if reserved_mass else tokens + 1
    model = KatzModel(
        spark, folder, tokens, total, (reserved_mass or 1) / total, [size], [discounts]
    )
    for n in range(2, order + 1):
        get_counts(n).write.parquet(f"{folder}/counts/order={n}")
        size, _, discounts, _ = _compute_discounts(model.counts(n), cutoff)
        model = replace(
            model, sizes=[*model.sizes, size], losses=[*model.losses, discounts]
        )
        _backoff_weights(model, n).write.parquet(f"{folder}/histories/order={n}")
    summary = {
        name: getattr(model, name)
        for name in ("tokens", "total", "unknown", "sizes", "losses")
    }
    spark.createDataFrame(
        pa.Table.from_pylist([summary]), _SUMMARY_SCHEMA
    ).write.parquet(f"{folder}/summary")
    return model


def _count_ngrams(texts: TokenizedTexts, codebook: Broadcast, order: int) -> DataFrame:
    """Return the `count` of each distinct n-gram of the given order. Unigrams reuse the per-block word counts."""

    def extract_keys(batches: Batches) -> Iterator[WeightedKeys]:
        for row in iter_block_rows(batches):
            if order == 1:
                yield read_word_counts(row, codebook.value)
            else:
                yield build_ngrams(read_block(row, codebook.value).tokens, order), None

    return count_keys(
        _select_block_columns(texts, order),
        extract_keys,
        _words(order),
        shard_count(texts.blocks, texts.tokens),
    )


def _frequent_words(counts: DataFrame) -> DataFrame:
    """Select the most frequent words for the codebook. Taking whole count buckets while they fit avoids a word sort."""
    count_bucket = floor(4 * log2("count"))
    buckets = sorted(counts.groupBy(count_bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([num_words for _, num_words in buckets]) <= _CODEBOOK_WORDS
    min_bucket = min(
        (bucket for (bucket, _), fits in zip(buckets, within_limit) if fits),
        default=math.inf,
    )
    return counts.filter((count_bucket >= min_bucket) & (col("word") != BOUNDARY))


def _read_codebook(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word long, count long").parquet(f"{folder}/codebook")


def _broadcast_codebook(spark: SparkSession, folder: str) -> Broadcast:
    ranked = (
        _read_codebook(spark, folder)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return spark.sparkContext.broadcast(Codebook(ranked["word"].to_numpy()))


def _compute_discounts(
    counts: DataFrame, cutoff: int
) -> tuple[int, int, list[float], float]:
    """Return the number of distinct n-grams, their total count, the discount per count, and the discounted mass."""
    buckets = (
        counts.groupBy(least("count", lit(cutoff + 2)))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    frequencies = {count: size for count, size, _ in buckets}
    discounts = good_turing_discounts(frequencies, cutoff)
    reserved_mass = sum(
        discount * frequencies.get(count, 0) for count, discount in enumerate(discounts)
    )
    return (
        sum(frequencies.values()),
        sum(total for *_, total in buckets),
        discounts,
        reserved_mass,
    )


def _backoff_weights(model: KatzModel, order: int) -> DataFrame:
    """Compute each history's backoff weight: its discounted mass divided by the lower-order mass of its unseen words.

    The denominator is derived from a difference of integer counts, so it stays numerically stable near zero.
    """
    word_cols = _words(order)

    def lookup_discount(count_col: str, ngram_order: int) -> Column:
        discounts = model.losses[ngram_order - 1]
        return get(
            lit(list(discounts)), least(count_col, lit(len(discounts) - 1)).cast("int")
        )

    lower_order_counts = model.counts(order - 1).toDF(*word_cols[1:], "shorter_count")
    joined = HotKeys.find(lower_order_counts, word_cols[1:], "shorter_count").join(
        model.counts(order), lower_order_counts
    )
    sums = joined.groupBy(*word_cols[:-1]).agg(
        F.sum("count").alias("seen"),
        F.sum(lookup_discount("count", order)).alias("set_aside"),
        F.sum("shorter_count").alias("shorter_seen"),
        F.sum(lookup_discount("shorter_count", order - 1)).alias("shorter_set_aside"),
    )
    if order == 2:
        sums = sums.withColumn("shorter_total", lit(model.total))
    else:
        totals = (
            model.histories(order - 1)
            .drop("backoff")
            .toDF(*word_cols[1:-1], "shorter_total")
        )
        sums = HotKeys.find(totals, word_cols[1:-1], "shorter_total").join(
            materialize(sums), totals
        )
    extra_count = (col("set_aside") == 0).cast("long")
    total = col("seen") + extra_count
    unseen_mass = expr(
        "(shorter_total - shorter_seen + shorter_set_aside) / shorter_total"
    )
    backoff = (col("set_aside") + extra_count) / total / unseen_mass
    return sums.select(*word_cols[:-1], total.alias("total"), backoff.alias("backoff"))


def _select_block_columns(texts: TokenizedTexts, key_length: int) -> DataFrame:
    """Select the block columns needed to build keys of `key_length` words."""
    return texts.blocks.select(
        "block", "words", *(["places"] if key_length > 1 else [])
    )


def _lookup_ngrams(
    texts: TokenizedTexts,
    codebook: Broadcast,
    table: DataFrame,
    order: int,
    key_length: int,
    num_shards: int,
) -> DataFrame:
    """Look up each block's n-grams of the given order in `table`, keyed by their first `key_length` words.

    For single-word keys, the block's vocabulary is looked up instead.
    """

    def extract_keys(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for row in iter_block_rows(batches):
            if key_length == 1:
                keys, _ = read_word_counts(row, codebook.value)
            else:
                keys = build_ngrams(read_block(row, codebook.value).tokens, order)[
                    :, :key_length
                ]
            yield row["block"][0].as_py(), keys

    return materialize(
        lookup_keys(
            _select_block_columns(texts, key_length),
            extract_keys,
            table,
            _words(key_length),
            num_shards,
        )
    )


@dataclass(frozen=True)
class _BlockScorer:
    """Score a block from its parts: tokens, unigram counts, then the counts and histories of each higher order."""

    codebook: Broadcast
    shards: int
    total: int
    unknown: float
    losses: Sequence[Sequence[float]]
    pseudo_count: float
    base_total: float

    def __call__(self, _: int, batches: Batches) -> Iterator[list]:
        first_batch = next(batches)
        block = read_block(first_batch[:1], self.codebook.value)
        parts = pa.Table.from_batches([first_batch, *batches])

        def unpack_lookup(part_index: int, keys: np.ndarray, width: int) -> np.ndarray:
            rows, _ = unpack(
                parts["cell"]
                .filter(pc.equal(parts["part"], part_index))
                .combine_chunks(),
                width,
            )
            return rows.take(DistinctKeys(keys, self.shards).places, axis=0).T

        def compute_probabilities(order: int) -> np.ndarray:
            if order == 1:
                unigram_probs = np.where(
                    word_counts > 0,
                    apply_discounts(word_counts, self.losses[0]) / self.total,
                    self.unknown,
                )
                return unigram_probs.take(block.places)
            lower_order_probs = compute_probabilities(order - 1)
            keys = build_ngrams(block.tokens, order)
            (counts,) = unpack_lookup(2 * order - 2, keys, 1)
            if order == 2:
                # A block ends with a boundary token, which also serves as the history of its first token.
                totals, weights = unpack_lookup(3, block.words[:, None], 2).take(
                    np.roll(block.places, 1), axis=1
                )
            else:
                totals, weights = unpack_lookup(2 * order - 1, keys[:, :-1], 2)
            backoff_probs = lower_order_probs * np.where(
                totals > 0, weights.view(np.float64), 1
            )
            return np.divide(
                apply_discounts(counts, self.losses[order - 1]),
                totals,
                out=backoff_probs,
                where=counts > 0,
            )

        (word_counts,) = unpack_lookup(1, block.words[:, None], 1)
        doc_ends = np.flatnonzero(block.places == BOUNDARY) + 1
        lengths = np.diff(doc_ends, prepend=0)
        is_known = np.sign(word_counts)
        base_scores = np.log10((word_counts + self.pseudo_count) / self.base_total)
        per_token = (
            is_known.take(block.places),
            base_scores.take(block.places),
            np.log10(compute_probabilities(len(self.losses))),
        )
        yield [
            first_batch["doc_ids"][0].values,
            lengths,
            *(np.add.reduceat(values, doc_ends - lengths) for values in per_token),
        ]


def _words(order: int) -> list[str]:
    return [f"word_{position}" for position in range(1, order + 1)]


def _read_ngram_table(
    spark: SparkSession, path: str, key_length: int, value_schema: str
) -> DataFrame:
    return spark.read.schema(
        ", ".join(
            [*(f"{word_col} long" for word_col in _words(key_length)), value_schema]
        )
    ).parquet(path)
