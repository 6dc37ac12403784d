"""Jobs that run the corpus operators on a data directory with production settings.

The input tables are `documents` (`doc_id`, `text`), `labels` (`doc_id`, `toxic`), `embeddings` (`vec_id`, `embedding`,
`label`) and `pages` (`page_id`, `url`, `html`). Reports contain digests instead of long texts, so runs are cheap
to compare. Vocabulary files are read from `TOKENIZER_DIR` unless another directory is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyflow.llm import (
    embeddings,
    lines,
    packing,
    repeats,
    secret_scan,
    sentence_pieces,
    simhash,
    toxicity,
    warc,
)
from tallyflow.llm.batches import text_or_empty
from tallyflow.llm.language_model import train_katz
from tallyflow.llm.tokenized import TokenizedTexts
from tallyflow.sources.datasets import read_table
from tallyflow.workspace import new_folder

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with a cosine similarity of at least 0.98, and keep the first in each cluster."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of an earlier document's, with a digest of the cleaned text."""
    cleaned = lines.drop_shared_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a third of them for evaluation."""
    docs = _read_documents(spark, data_dir)
    score = train_toxicity_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 4096-token training sequences."""
    return build_packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again, returning digests of both results."""
    decoded = sentence_pieces.round_trip(
        _read_documents(spark, data_dir), _vocabulary_path(tokenizer_dir, PIECE_MODEL)
    )
    return decoded.selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new `folder`, deduplicating payloads, then read the records back."""
    folder = folder or new_folder(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "if(record_type = 'revisit', bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of 4-word shingles are within a Hamming distance of 4."""
    clusters = simhash.cluster_by_simhash(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as repeated spans of 200 bytes or more, with a digest of the remainder."""
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return repeats.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a Katz model with a tenth of the documents held out, save it to `folder`, and score every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=10, fold=0)
    training, held_out = (
        TokenizedTexts.of(docs.filter(predicate))
        for predicate in (~is_held_out, is_held_out)
    )
    model = train_katz(training, folder)
    return model.score(training + held_out).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on `docs`, using the labels in `data_dir` that are not held out."""
    return toxicity.train_from_labels(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split and pack `docs`, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = packing.split_into_pieces(
        docs, _vocabulary_path(tokenizer_dir, WORD_VOCABULARY), END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(folds: int = 3, fold: int = 1) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _vocabulary_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
