"""Validation, decoding, compaction and auditing of click topic messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    isnull,
    nullifzero,
    size,
    struct,
    when,
)

from tallyflow.functions.records import count_fields, first_field, split_fields
from tallyflow.functions.times import parse_timestamp, seconds_between, slot_start
from tallyflow.operators.keys import get_latest_per_key
from tallyflow.operators.quantiles import (
    aggregate_ranked,
    quantile,
    row_count,
    value_count,
)
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.sources.topics import MESSAGE_FILE

# The fields of a click record, by position.
CLICK_FIELDS = (
    "click_id",
    "user_id",
    "timestamp",
    "url",
    "country",
    "city",
    "browser",
    "os",
    "device",
)

MESSAGE_KEY = ("msg_partition", "msg_offset")

# Records are unkeyed, so versions of a click can land in any partition. This ordering determines the latest version.
ARRIVAL_ORDER = ("arrival_ts", *MESSAGE_KEY)

# Key and ordering for any topic source. Only messages read from a directory of text files have a file name.
FULL_MESSAGE_KEY = (MESSAGE_FILE, *MESSAGE_KEY)
FULL_ARRIVAL_ORDER = ("arrival_ts", *FULL_MESSAGE_KEY)


def rejection_reason() -> Column:
    """Return the reason a message cannot be ingested, or null if it can.

    Invalid field values, such as a malformed timestamp, do not cause rejection.
    """
    return (
        when(isnotnull("msg_error"), "transport_error")
        .when(isnull("value"), "null_payload")
        .when(count_fields("value") < len(CLICK_FIELDS), "too_few_fields")
    )


def extract_user_id() -> Column:
    """Extract the user ID (the second field) from a message, whether or not the message is valid."""
    return get(split_fields("value"), CLICK_FIELDS.index("user_id"))


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the messages that pass validation."""
    return messages.filter(rejection_reason().isNull())


def filter_rejected(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with their `reason` and `field_count`."""
    annotated = messages.withColumns(
        {"reason": rejection_reason(), "field_count": count_fields("value")}
    )
    return annotated.filter(isnotnull("reason"))


def decode(messages: DataFrame) -> DataFrame:
    """Add the nine click fields, the parsed timestamp `ts` and the `extra_fields` count to accepted messages."""
    fields = col("_fields")
    return (
        messages.withColumn("_fields", split_fields("value"))
        .withColumns(
            {name: get(fields, position) for position, name in enumerate(CLICK_FIELDS)}
        )
        .withColumns(
            {
                "ts": parse_timestamp("timestamp"),
                "extra_fields": size(fields) - len(CLICK_FIELDS),
            }
        )
        .drop("_fields")
    )


def click_log(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages and decode every version of every click."""
    deduplicated = (
        filter_accepted(messages).select(*MESSAGE_KEY, "arrival_ts", "value").distinct()
    )
    return decode(deduplicated).drop("value")


def build_quarantine_records(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message with its raw payload, rejection reason and number of `deliveries`."""
    key_cols = [name for name in FULL_MESSAGE_KEY if name in messages.columns]
    group_cols = (
        *key_cols,
        "arrival_ts",
        "value",
        "msg_error",
        "reason",
        "field_count",
    )
    return (
        filter_rejected(messages)
        .groupBy(*group_cols)
        .agg(count("*").alias("deliveries"))
    )


def get_latest_clicks(messages: DataFrame) -> DataFrame:
    """Return the latest version of each click by arrival order. Only those versions are fully decoded."""
    order_cols = [name for name in FULL_ARRIVAL_ORDER if name in messages.columns]
    versions = filter_accepted(messages).select(
        first_field("value").alias("click_id"), *order_cols, "value"
    )
    return decode(get_latest_per_key(versions, ["click_id"], order_cols)).select(
        *CLICK_FIELDS, *order_cols
    )


def compacted_log(messages: DataFrame) -> DataFrame:
    """Return the latest raw message for each click, with its version and distinct payload counts.

    Each level is partially aggregated before its shuffle, so a frequently resent click ID does not cause skew.
    """
    deduplicated = filter_accepted(messages).select(*ARRIVAL_ORDER, "value").distinct()
    payloads = deduplicated.groupBy("value").agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("arrival"),
        count("*").alias("versions"),
        F.min("arrival_ts").alias("first_arrival_ts"),
    )
    clicks = payloads.groupBy(first_field("value").alias("click_id")).agg(
        F.max(struct("arrival.*", "value")).alias("last"),
        F.sum("versions").alias("versions"),
        count("*").alias("distinct_payloads"),
        F.min("first_arrival_ts").alias("first_arrival_ts"),
    )
    latest_cols = [f"last.{name}" for name in (*MESSAGE_KEY, "arrival_ts", "value")]
    return clicks.select(
        "click_id", *latest_cols, "versions", "distinct_payloads", "first_arrival_ts"
    )


def find_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find the contiguous offset ranges in each partition and the number of missing offsets after each range."""

    def aggregate_by_offset(deliveries: DataFrame) -> DataFrame:
        error_flag = F.max(col("failed").cast("long")).alias("error_messages")
        return deliveries.groupBy(*MESSAGE_KEY).agg(
            count("*").alias("deliveries"), error_flag
        )

    deliveries = messages.select(*MESSAGE_KEY, isnotnull("msg_error").alias("failed"))
    offset = col("msg_offset")
    return (
        Sequences.of(
            deliveries, ["msg_partition"], ["msg_offset"], condense=aggregate_by_offset
        )
        .with_next(next_offset="msg_offset")
        .with_columns(
            first_offset=offset,
            last_offset=offset,
            redeliveries=col("deliveries") - 1,
            missing_after=nullifzero(col("next_offset") - offset - 1),
        )
        .runs(
            col("next_offset") - 1 != offset,
            first_offset=F.min,
            last_offset=F.max,
            deliveries=F.sum,
            redeliveries=F.sum,
            error_messages=F.sum,
            missing_after=F.max,
        )
    )


def compute_hourly_arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag from event time to arrival, in seconds, per arrival hour."""
    hourly = messages.withColumn(
        "arrival_hour", slot_start("arrival_ts", timedelta(hours=1))
    )
    lag = seconds_between("ts", "arrival_ts").alias("lag")
    return aggregate_ranked(
        decode(filter_accepted(hourly))
        .select(*MESSAGE_KEY, "arrival_hour", lag)
        .distinct(),
        ["arrival_hour"],
        "lag",
        row_count().alias("messages"),
        value_count().alias("timed_messages"),
        quantile(0.5).alias("lag_median"),
        quantile(0.99).alias("lag_p99"),
        quantile(1).alias("lag_max"),
        hot=HotKeys.find(hourly, ["arrival_hour"]),
    )
