"""Keyed click store: one row per click id, with fields grouped into three column families."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tallyflow.functions.records import join_fields
from tallyflow.functions.times import date_of, format_timestamp, parse_timestamp
from tallyflow.operators.joins import fits_broadcast, estimate_row_bytes
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.clicks.journeys import with_time_spent
from tallyflow.plans.clicks.messages import (
    CLICK_FIELDS,
    FULL_ARRIVAL_ORDER,
    get_latest_clicks,
)
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.sources.topics import Topic

# Maps each column family to its fields.
COLUMN_FAMILIES = {
    "click_data": ("user_id", "timestamp", "url"),
    "geo_data": ("country", "city"),
    "user_agent_data": ("browser", "os", "device"),
}

USER_ID_FIELD = "click_data.user_id"
ERASED = "erased"

_LINEAGE_SCHEMA = (
    "arrival_ts TIMESTAMP_NTZ, msg_file STRING, msg_partition INT, msg_offset BIGINT"
)


class ClickStore(KeyedTable):
    """Table with one row per click. Rows carry message lineage so an older message never overwrites a newer one.

    Clicks from `erased_users`, who are identified only by hashed ids, are stored as tombstones. A tombstone keeps
    only the click id and arrival order and is flagged as `erased`, which also hides older versions of the click.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['click_store']}, {_LINEAGE_SCHEMA}, {ERASED} BOOLEAN"
        super().__init__(
            spark, path, schema, keys=["click_id"], precedence=FULL_ARRIVAL_ORDER
        )
        self.erased_users = KeyedTable(
            spark, f"{path}/_erased_users", "user_digest BINARY", ["user_digest"]
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        return super().read(key_filter).filter(f"{ERASED} IS NOT TRUE").drop(ERASED)

    def upsert(self, changes: DataFrame, label: str) -> DataFrame:
        return super().upsert(self._blanked(changes), label)

    def replace(self, rows: DataFrame, label: str = "import") -> None:
        super().replace(self._blanked(rows), label)

    def mark_erased(self, rows: DataFrame, user_id: Column) -> DataFrame:
        """Add a boolean `erased` column that is true when `user_id` belongs to an erased user."""
        if self.erased_users.label() is None:
            return rows.withColumn(ERASED, lit(False))
        erased_digests = self.erased_users.read().withColumn("_listed", lit(True))
        rows = rows.withColumn("user_digest", user_digest(user_id))
        if fits_broadcast(
            self.spark, self.erased_users.read_files().count() * estimate_row_bytes(6)
        ):
            joined = rows.join(broadcast(erased_digests), "user_digest", "left")
        else:
            joined = HotKeys.find(rows, ["user_digest"]).join(
                rows, erased_digests, "left"
            )
        return joined.withColumn(ERASED, isnotnull("_listed")).drop(
            "user_digest", "_listed"
        )

    def _blanked(self, clicks: DataFrame) -> DataFrame:
        if self.erased_users.label() is None or "click_data" not in clicks.columns:
            return clicks
        masked_cols = {
            family: when(~col(ERASED), col(family))
            for family in COLUMN_FAMILIES
            if family in clicks.columns
        }
        return self.mark_erased(clicks, col(USER_ID_FIELD)).withColumns(masked_cols)


def open_click_store(spark: SparkSession, path: str) -> ClickStore:
    """Open the click store at `path`."""
    return ClickStore(spark, path)


def user_digest(user_id: Column) -> Column:
    """Return the binary SHA-256 digest that is stored in place of an erased user's id."""
    return unhex(sha2(user_id, 256))


def nest_column_families(clicks: DataFrame) -> DataFrame:
    """Nest flat click fields into one struct per column family, leaving other columns unchanged."""
    return clicks.withColumns(
        {name: struct(*fields) for name, fields in COLUMN_FAMILIES.items()}
    ).drop(*CLICK_FIELDS[1:])


def flatten(store: DataFrame) -> DataFrame:
    """Flatten stored clicks into the nine click fields plus the parsed timestamp `ts`."""
    clicks = store.select("click_id", *(f"{family}.*" for family in COLUMN_FAMILIES))
    return clicks.withColumn("ts", parse_timestamp("timestamp"))


def register_clicks(store: DataFrame, view: str = "clicks") -> DataFrame:
    """Register the flattened clicks as a temporary view for `spark.sql` and return them."""
    clicks = flatten(store)
    clicks.createOrReplaceTempView(view)
    return clicks


def query_store(store: ClickStore, statement: str, view: str = "clicks") -> DataFrame:
    """Run Spark SQL against a live store. `view` exposes its current clicks, flattened and with `time_spent`."""
    with_time_spent(flatten(store.read())).createOrReplaceTempView(view)
    return store.spark.sql(statement)


def publish_clicks(store: DataFrame, topic: Topic, quarantine_path: str) -> DataFrame:
    """Publish stored clicks to a topic and return each click's serialized record with a `published` flag.

    A comma or line break in a field would misalign the fields when the record is parsed. Such clicks are
    appended to the Parquet table at `quarantine_path` instead.
    """
    records = flatten(store).withColumn("value", join_fields(CLICK_FIELDS))
    records = records.withColumn("published", isnotnull("value"))
    records.filter("NOT published").select(*CLICK_FIELDS).write.mode("append").parquet(
        quarantine_path
    )
    topic.publish(records.filter("published"))
    return records.select("click_id", "value", "published")


def export_by_day(store: DataFrame, path: str) -> DataFrame:
    """Write flattened clicks to a new directory, partitioned by `click_date`, and read them back."""
    clicks = flatten(store).withColumns(
        {"ts_text": format_timestamp("ts"), "click_date": date_of("ts")}
    )
    # Rebalance so that a low-volume day gets one file and a high-volume day is split across many tasks.
    clicks.hint("rebalance", "click_date").write.partitionBy("click_date").parquet(path)
    return store.sparkSession.read.schema(clicks.schema).parquet(path)


def export_cells(store: DataFrame, path: str) -> DataFrame:
    """Write one `family:qualifier` cell per non-null field to a new directory, and read the cells back.

    Files are sorted and cover disjoint key ranges, as a bulk load requires. Clicks are shuffled and sorted
    before being exploded into cells, in cell order, which avoids sorting eight times as many rows.
    """
    cell_names = sorted(
        f"{family}:{field}"
        for family, fields in COLUMN_FAMILIES.items()
        for field in fields
    )
    cells = array(
        *(
            struct(lit(name), col(name.replace(":", ".")).alias("value"))
            for name in cell_names
        )
    )
    sorted_clicks = store.repartitionByRange("click_id").sortWithinPartitions(
        "click_id"
    )
    cell_rows = (
        sorted_clicks.select("click_id", inline(cells))
        .toDF("row_key", "cell", "cell_value")
        .dropna()
    )
    cell_rows.write.parquet(path)
    return store.sparkSession.read.schema(cell_rows.schema).parquet(path)


def get_pending_changes(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Classify each click in `messages` as an insert, an update or unchanged relative to the store."""
    fields = CLICK_FIELDS[1:]
    stored = flatten(store).select("click_id", struct(*fields).alias("stored"))
    changed_fields = concat_ws(
        ",",
        *(when(~col(name).eqNullSafe(col("stored")[name]), name) for name in fields),
    )
    is_new = isnull("stored")
    change_type = (
        when(is_new, "insert")
        .when(col("changed_fields") != "", "update")
        .otherwise("unchanged")
    )
    return (
        get_latest_clicks(messages)
        .join(stored, "click_id", "left")
        .withColumn("changed_fields", when(is_new, "").otherwise(changed_fields))
        .select(
            "click_id", change_type.alias("change_type"), "changed_fields", "arrival_ts"
        )
    )
