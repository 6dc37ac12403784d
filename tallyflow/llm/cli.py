"""Apply a corpus operator to a Parquet table and write the result to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyflow.cli.arguments import Commands, read_input
from tallyflow.llm import (
    conversations,
    embeddings,
    fingerprints,
    language_model,
    lines,
    packing,
    repeats,
    secret_scan,
    sentence_pieces,
    simhash,
    toxicity,
    warc,
    whitening,
)
from tallyflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tallyflow.llm", description=__doc__)
    commands = Commands(parser)
    io_args = {"input": "TABLE", "output": "FOLDER"}
    for run in (
        _dedup_vectors,
        _fingerprint,
        _mask_secrets,
        _dedup_lines,
        _dedup_documents,
        _dedup_bytes,
        _write_warc,
    ):
        commands.add(run.__name__[1:].replace("_", "-"), run, **io_args)
    commands.add("drop-toxic", _drop_toxic, **io_args, labels="TABLE")
    commands.add("encode", _encode, **io_args, model="FILE")
    commands.add("read-warc", _read_warc, input="PATH", output="FOLDER")
    pack = commands.add("pack", _pack, **io_args, tokenizer="FILE")
    pack.add_argument(
        "--end-id",
        type=int,
        required=True,
        help="the id that ends each document, and pads",
    )
    pack.add_argument(
        "--capacity",
        type=int,
        default=packing.DEFAULT_CAPACITY,
        help="the tokens in a sequence",
    )
    whiten = commands.add("whiten", _whiten, **io_args).add_mutually_exclusive_group()
    whiten.add_argument(
        "--model", metavar="FOLDER", help="a stored fit; default: fit the input itself"
    )
    fit = commands.add("fit-whitening", _fit_whitening, **io_args)
    fit.add_argument(
        "--extend",
        metavar="FOLDER",
        help="a stored fit of earlier vectors, which then count too",
    )
    for command in (whiten, fit):
        command.add_argument(
            "--components", type=int, help="how many to keep; default: all"
        )
    train = commands.add(
        "train-language-model", _train_language_model, **io_args
    ).add_mutually_exclusive_group()
    train.add_argument(
        "--order",
        type=int,
        default=language_model.DEFAULT_ORDER,
        help="the words in an n-gram",
    )
    train.add_argument(
        "--extend",
        metavar="FOLDER",
        help="a stored model of earlier texts, which then count too",
    )
    commands.add("score", _score, **io_args, model="FOLDER")
    commands.add("prefix-trie", _prefix_trie, **io_args)
    commands.add("prefix-reuse", _prefix_reuse, **io_args)
    args = parser.parse_args(argv)
    args.run(args)


def _read(table: str) -> DataFrame:
    return read_input(build_session(), table)


def _dedup_vectors(args: Namespace) -> None:
    """Cluster near-duplicate embeddings within each label."""
    embeddings.find_near_duplicate_vectors(_read(args.input)).write.parquet(args.output)


def _fingerprint(args: Namespace) -> None:
    """Add a fingerprint to each document."""
    fingerprints.with_fingerprints(_read(args.input)).write.parquet(args.output)


def _mask_secrets(args: Namespace) -> None:
    """Mask credentials in documents."""
    secret_scan.mask_secrets(_read(args.input)).write.parquet(args.output)


def _dedup_lines(args: Namespace) -> None:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it."""
    lines.drop_shared_lines(_read(args.input)).write.parquet(args.output)


def _dedup_documents(args: Namespace) -> None:
    """Keep the first of each group of near-duplicate documents."""
    simhash.drop_near_duplicates(_read(args.input)).write.parquet(args.output)


def _dedup_bytes(args: Namespace) -> None:
    """Remove repeated passages of 200 bytes or more from documents."""
    repeats.drop_repeated_passages(_read(args.input)).write.parquet(args.output)


def _drop_toxic(args: Namespace) -> None:
    """Train a toxicity classifier from labels and filter out toxic documents."""
    docs = _read(args.input)
    toxicity.drop_toxic(
        docs, toxicity.train_from_labels(docs, _read(args.labels))
    ).write.parquet(args.output)


def _encode(args: Namespace) -> None:
    """Add SentencePiece token ids to each document."""
    sentence_pieces.encode_pieces(_read(args.input), args.model).write.parquet(
        args.output
    )


def _pack(args: Namespace) -> None:
    """Tokenise documents and pack them into padded training sequences."""
    pieces = packing.split_into_pieces(
        _read(args.input), args.tokenizer, args.end_id, args.capacity
    )
    packed = packing.pack_pieces(pieces, args.capacity)
    packing.assemble_sequences(packed, args.end_id, args.capacity).write.parquet(
        args.output
    )


def _write_warc(args: Namespace) -> None:
    """Write pages as .warc.zst archives."""
    warc.write_warc(_read(args.input), args.output)


def _read_warc(args: Namespace) -> None:
    """Read .warc.zst archives into a table of records, with an error row for each corrupt record."""
    warc.read_warc(build_session(), args.input, keep_errors=True).write.parquet(
        args.output
    )


def _whiten(args: Namespace) -> None:
    """Add the whitened (uncorrelated, unit-variance) components of each embedding."""
    vectors = _read(args.input)
    saved_model = args.model and whitening.Whitening.load(
        vectors.sparkSession, args.model
    )
    (saved_model or whitening.fit_whitening(vectors, args.components)).apply(
        vectors
    ).write.parquet(args.output)


def _fit_whitening(args: Namespace) -> None:
    """Fit and save the mean and principal components of embeddings, for use with `whiten --model`."""
    vectors = _read(args.input)
    spark = vectors.sparkSession
    fit = (
        whitening.Whitening.load(spark, args.extend).extended
        if args.extend
        else whitening.fit_whitening
    )
    fit(vectors, args.components).save(spark, args.output)


def _train_language_model(args: Namespace) -> None:
    """Train and save an n-gram language model with Katz backoff."""
    docs = _read(args.input)
    if args.extend:
        language_model.KatzModel.load(docs.sparkSession, args.extend).extended(
            docs, args.output
        )
    else:
        language_model.train_katz(docs, args.output, args.order)


def _score(args: Namespace) -> None:
    """Compute each document's probability and perplexity under a saved language model."""
    language_model.KatzModel.load(build_session(), args.model).score(
        _read(args.input)
    ).write.parquet(args.output)


def _prefix_trie(args: Namespace) -> None:
    """List conversation prefixes with their last turn and the tokens saved by prefix caching."""
    turns = _read(args.input)
    conversations.prefix_trie(turns).with_turns(turns).write.parquet(args.output)


def _prefix_reuse(args: Namespace) -> None:
    """Report how much of each conversation is already in the prefix cache from earlier conversations."""
    conversations.prefix_trie(_read(args.input)).reuse().write.parquet(args.output)
