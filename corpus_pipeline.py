"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the previous stage's
full output. All but the last preserve the input columns, including extra ones, and update `n_chars` whenever they
rewrite the text. Null text is treated as empty and stays null, and empty input produces empty output.
See the individual operators for how duplicate rows and null ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tallyflow.llm import lines, queries, secret_scan, simhash, toxicity
from tallyflow.sources.datasets import read_table
from tallyflow.sources.folders import VersionedFolder
from tallyflow.workspace import new_folder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the `labels` table in `sf_dir` and drop documents scoring 0.7 or higher."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document. Documents left empty are retained."""
    cleaned = lines.drop_shared_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("given"))
    )
    columns = (
        col("text") if name == "text" else col("given")[name].alias(name)
        for name in docs.columns
    )
    return _update_char_count(cleaned.select(*columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. All texts without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, leaving the rest of each document unchanged."""
    return _update_char_count(secret_scan.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk with its position in a packed sequence."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to `folder`.

    `folder` defaults to a new directory under the shared folder. Pass the `folder` of an earlier run on the same
    input to resume after its last completed stage.
    """
    checkpoints = VersionedFolder(spark, folder or new_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.find(name):
            checkpoints.write(stage(spark, docs, sf_dir).write.format("parquet"), name)
        docs = read_stage_output(spark, checkpoints.path, name)
    return docs


def read_stage_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stage's output from a run's `folder`. The `secret_scan` output is the cleaned corpus."""
    version = VersionedFolder(spark, folder).find(name)
    if version is None:
        raise ValueError(f"{folder} holds no finished stage {name!r}")
    return spark.read.parquet(version.path)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
