from tallyflow.llm import cli
from tallyflow.sources.datasets import table_path
from tests.llm.corpora import DOCUMENT_SCHEMA, read_stored_rows
from tests.support.rows import make_df, collect_sorted


def test_dedup_lines_then_pack_produces_sequences(spark, tmp_path, word_vocabulary):
    make_df(
        spark, [(1, "one shared line"), (2, "one shared line\nmore")], DOCUMENT_SCHEMA
    ).write.parquet(f"{tmp_path}/raw")
    cli.main(["dedup-lines", f"--input={tmp_path}/raw", f"--output={tmp_path}/clean"])
    options = [f"--tokenizer={word_vocabulary}", "--end-id=2", "--capacity=10"]
    cli.main(
        ["pack", f"--input={tmp_path}/clean", f"--output={tmp_path}/packed", *options]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/packed"), "sequence_id", "piece_lengths"
    ) == [(0, [4, 2])]


def test_warc_round_trip(spark, small_data_dir, tmp_path):
    cli.main(
        [
            "write-warc",
            f"--input={table_path(small_data_dir, 'pages')}",
            f"--output={tmp_path}/crawl",
        ]
    )
    cli.main(
        [
            "read-warc",
            f"--input={tmp_path}/crawl/*.warc.zst",
            f"--output={tmp_path}/records",
        ]
    )
    payloads = collect_sorted(
        spark.read.parquet(f"{tmp_path}/records").selectExpr("string(payload)")
    )
    assert payloads == sorted(read_stored_rows(small_data_dir, "pages", ["html"]))


def test_saved_language_model_gives_lower_perplexity_to_seen_word_order(
    spark, tmp_path
):
    make_df(
        spark, enumerate(["the cat sat", "the dog sat", "the cat ran"]), DOCUMENT_SCHEMA
    ).write.parquet(f"{tmp_path}/old")
    make_df(
        spark, [(1, "sat cat the"), (2, "The cat sat")], DOCUMENT_SCHEMA
    ).write.parquet(f"{tmp_path}/new")
    cli.main(
        [
            "train-language-model",
            f"--input={tmp_path}/old",
            f"--output={tmp_path}/model",
        ]
    )
    cli.main(
        [
            "score",
            f"--input={tmp_path}/new",
            f"--output={tmp_path}/scores",
            f"--model={tmp_path}/model",
        ]
    )
    assert [
        doc_id
        for _, doc_id in collect_sorted(
            spark.read.parquet(f"{tmp_path}/scores"), "perplexity", "doc_id"
        )
    ] == [2, 1]


def test_whiten_and_prefix_trie_commands(spark, small_data_dir, tmp_path):
    embeddings_path, turns_path = (
        table_path(small_data_dir, name) for name in ("embeddings", "conversations")
    )
    cli.main(
        [
            "whiten",
            f"--input={embeddings_path}",
            f"--output={tmp_path}/white",
            "--components=3",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/white").selectExpr("size(whitened)").distinct()
    ) == [(3,)]
    cli.main(["prefix-trie", f"--input={turns_path}", f"--output={tmp_path}/trie"])
    turn_count_df = (
        spark.read.parquet(f"{tmp_path}/trie")
        .filter("text IS NOT NULL")
        .selectExpr("sum(n_convs)")
    )
    assert collect_sorted(turn_count_df) == [(spark.read.parquet(turns_path).count(),)]
