from random import Random

import pytest
from pyspark.sql.functions import col

from tallyflow.operators.keys import diff_snapshots
from tallyflow.sources import folders, keyed_table
from tallyflow.sources.keyed_table import CounterTable, KeyedTable
from tests.support.rows import make_df, collect_sorted

SCHEMA = "key STRING, value INT"
CHANGE_SCHEMA = f"{SCHEMA}, _deleted BOOLEAN"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_after=3)


def test_new_table_is_empty(table):
    assert collect_sorted(table.read()) == []


@pytest.mark.parametrize(
    "snapshot_rows, compaction", [(0, "-compacted-"), (500, "-whole-batch-")]
)
@pytest.mark.parametrize("is_large", [False, True])
def test_upserts_match_dict_semantics_across_compactions(
    spark, request, table, snapshot_rows, compaction, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = Random(5)
    expected = {str(i): i for i in range(snapshot_rows)}
    if expected:
        table.replace(make_df(spark, expected.items(), SCHEMA))
    for batch in range(8):
        changes = [
            (key, batch, rng.random() < 0.4)
            for key in rng.sample([None, "", *"0123ab"], 4)
        ]
        table.upsert(make_df(spark, changes, CHANGE_SCHEMA), f"batch-{batch}")
        expected.update(
            {key: None if deleted else value for key, value, deleted in changes}
        )
        assert sorted(table.read().collect(), key=lambda row: str(row[0])) == sorted(
            ((key, value) for key, value in expected.items() if value is not None),
            key=lambda row: str(row[0]),
        )
    active_folders = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert (
        any(compaction in folder for folder in active_folders)
        and len(active_folders) <= 4
    )


def test_upsert_is_idempotent_per_label(spark, table):
    table.upsert(make_df(spark, [("a", 1)], SCHEMA), "first")
    table.compact()
    committed_changes = table.upsert(make_df(spark, [("a", 2)], SCHEMA), "first")
    assert collect_sorted(committed_changes) == [("a", 1, False)]
    assert collect_sorted(table.read()) == [("a", 1)]


def test_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], precedence=["value"])
    table.replace(make_df(spark, [("a", 5), ("b", None)], SCHEMA))
    table.upsert(make_df(spark, [("a", 4), ("b", 1)], SCHEMA), "late")
    assert collect_sorted(table.read()) == [("a", 5), ("b", 1)]


def test_counters_accumulate_across_compactions_and_ignore_replayed_batches(
    spark, tmp_path
):
    schema = "key STRING, value BIGINT"
    table = CounterTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    table.replace(make_df(spark, [(str(i), 10) for i in range(20)], schema))
    for batch in (0, 1, 2, 2, 3, 4, 5):
        table.upsert(
            make_df(spark, [(None, 1), (str(batch), 1)], schema), f"batch-{batch}"
        )
    assert dict(table.read().collect()) == {
        None: 6,
        **{str(i): 10 + (i < 6) for i in range(20)},
    }


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table, monkeypatch):
    def fail(*_):
        raise OSError("power cut")

    table.upsert(make_df(spark, [("a", 1)], SCHEMA), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "touch", fail)
        table.upsert(make_df(spark, [("a", 2)], SCHEMA), "second")
    assert collect_sorted(table.read()) == [("a", 1)]

    table.upsert(make_df(spark, [("a", 3)], SCHEMA), "second")
    assert collect_sorted(table.read()) == [("a", 3)]
    (uncommitted,) = table.superseded()
    assert collect_sorted(
        spark.read.parquet(uncommitted.path), "key", "value", "_deleted"
    ) == [("a", 2, False)]


def test_upsert_filesystem_calls_do_not_grow_with_version_history(
    spark, table, monkeypatch
):
    df = make_df(spark, [("a", 1)], SCHEMA)
    calls = []
    hadoop_path = folders.hadoop_path

    def count_upsert_fs_calls(label):
        calls.clear()
        table.upsert(df, label)
        return len(calls)

    for _ in range(2):
        table.replace(df)
    monkeypatch.setattr(
        folders, "hadoop_path", lambda *args: calls.append(args) or hadoop_path(*args)
    )
    baseline_calls = count_upsert_fs_calls("early")
    for _ in range(20):
        table.replace(df)
    assert count_upsert_fs_calls("late") == baseline_calls
    assert KeyedTable(spark, table.path, SCHEMA, ["key"]).position() == table.position()


def test_read_since_applies_lower_bound_per_owner(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "owner BIGINT, time BIGINT", ["time", "owner"]
    )
    table.replace(spark.range(1500).selectExpr("id DIV 10 AS owner", "id % 10 AS time"))
    for num_owners in (0, 3, 140):
        bounds = spark.range(num_owners).selectExpr("id AS owner", "id % 7 AS time")
        assert collect_sorted(table.read_since(bounds)) == [
            (o, time) for o in range(num_owners) for time in range(o % 7, 10)
        ]


def test_compaction_writes_plain_parquet_without_breaking_existing_readers(
    spark, table
):
    table.upsert(make_df(spark, [("a", 1), ("b", 1)], SCHEMA), "first")
    table.upsert(
        make_df(spark, [("a", 2, False), ("b", 1, True)], CHANGE_SCHEMA), "second"
    )
    pre_compaction_df = table.read(lambda df: df.filter(col("key") <= "b"))
    assert (
        collect_sorted(spark.read.parquet(table.compact()))
        == collect_sorted(pre_compaction_df)
        == [("a", 2)]
    )


def test_diff_snapshots_returns_inserts_updates_and_deletes(spark):
    old = make_df(spark, [("same", None), ("gone", 1), (None, 2)], SCHEMA)
    new = make_df(spark, [("same", None), ("new", 3), (None, None)], SCHEMA)
    assert collect_sorted(diff_snapshots(old, new, ["key"])) == [
        (None, None, False),
        ("gone", 1, True),
        ("new", 3, False),
    ]


def test_bucket_count_scales_with_rows_and_dropped_catalog_entry_is_recovered(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_ROWS_PER_BUCKET", 100)
    existing_tables = set(collect_sorted(spark.sql("SHOW TABLES"), "tableName"))
    table.replace(spark.range(300).selectExpr("string(id) AS key", "1 AS value"))
    for batch, num_buckets in enumerate([4, 8]):
        table.upsert(
            spark.range(250, 300 + 200 * batch).selectExpr(
                "string(id) AS key", "2 AS value"
            ),
            str(batch),
        )
        assert len(spark.read.parquet(table.compact()).inputFiles()) == num_buckets
    ((name,),) = (
        set(collect_sorted(spark.sql("SHOW TABLES"), "tableName")) - existing_tables
    )
    spark.sql(f"DROP TABLE {name}")
    table.upsert(spark.range(50).selectExpr("string(id) AS key", "3 AS value"), "last")
    assert collect_sorted(table.read().groupBy("value").count()) == [
        (1, 200),
        (2, 250),
        (3, 50),
    ]


def test_changed_keys_are_tracked_across_merges_and_compactions_but_not_replace(
    spark, table
):
    table.replace(spark.range(100).selectExpr("string(id) AS key"))
    positions = []
    for key in "abcde":
        positions.append(table.position())
        table.upsert(make_df(spark, [(key, 1)], SCHEMA), key)
        if key == "d":
            table.compact()
    for offset, position in enumerate([*positions, table.position()]):
        assert collect_sorted(table.keys_changed_since(position)) == list(
            zip("abcde"[offset:])
        )
    table.replace(table.read())
    assert table.keys_changed_since(positions[-1]) is None
