"""Reference DuckDB SQL for the final results of the streaming queries, over views named after the input tables."""

from tallyflow.plans.clicks.messages import CLICK_FIELDS
from tallyflow.plans.clicks.sql import (
    CLICK_TIME,
    CLICK_TOPIC_PUBLISH,
    REPORT_OF_CLICKS,
    WITH_MESSAGES,
    WITH_UPSERTED_CLICKS,
)
from tallyflow.plans.readings.sql import (
    WITH_BUCKETS,
    WITH_VALID_READINGS,
    slot_grid_sql,
)

CLICK_STREAM_INGEST = f"{WITH_UPSERTED_CLICKS} SELECT * FROM upserted"

CLICK_TOPIC_TO_INDEX = (
    f"{WITH_MESSAGES}, clicks AS (SELECT * FROM winners), {REPORT_OF_CLICKS}"
)

LIVE_STORE_SQL = f"""
WITH clicks AS ({WITH_UPSERTED_CLICKS} SELECT *, {CLICK_TIME} AS ts FROM upserted), {REPORT_OF_CLICKS}"""

_MIGRATED_COLUMNS = ", ".join(
    f"if(published, coalesce({name}, ''), {name}) AS {name}" for name in CLICK_FIELDS
)

CLICK_STORE_REBUILD = f"""{WITH_UPSERTED_CLICKS}
SELECT {_MIGRATED_COLUMNS}, CASE WHEN NOT published THEN 'set_aside'
    WHEN {" || ".join(f"clicks.{name}" for name in CLICK_FIELDS)} IS NULL THEN 'nulls_emptied'
    ELSE 'intact' END AS status
FROM clicks JOIN ({CLICK_TOPIC_PUBLISH}) USING (click_id)"""

STREAM_PAGE_TRAFFIC = f"""{WITH_MESSAGES}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS period_start, url,
    count(DISTINCT click_id) AS num_clicks, count(DISTINCT user_id) AS num_unique_users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM decoded WHERE ts IS NOT NULL) GROUP BY ALL"""

STREAM_CLICK_SESSIONS = f"""{WITH_MESSAGES}, marked AS (
    SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT click_id, user_id, ts FROM decoded WHERE ts IS NOT NULL AND user_id <> '')
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_clicks
FROM (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit"""

STREAM_METER_BUCKETS = f"""{WITH_BUCKETS}
SELECT container_id, operation, timestamp, value, readings FROM buckets JOIN uses USING (point_id)"""

STREAM_LATEST_READINGS = f"""{WITH_VALID_READINGS}
SELECT *, lead(capture_date) OVER w AS previous_date, lead(value) OVER w AS previous_value
FROM (SELECT point_id, capture_date, max(value) AS value FROM usable GROUP BY ALL)
WINDOW w AS (PARTITION BY point_id ORDER BY capture_date DESC) QUALIFY row_number() OVER w = 1"""

STREAM_POINT_OUTAGES = """
SELECT point_id, capture_date AS last_heard,
    lead(capture_date) OVER (PARTITION BY point_id ORDER BY capture_date) AS next_heard,
    date_diff('microsecond', capture_date, coalesce(next_heard, max(capture_date) OVER ())) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT point_id, capture_date FROM point_history WHERE capture_date IS NOT NULL AND NOT isnan(value))
QUALIFY silent_hours > 24"""

STREAM_PRODUCTION_RATE = f"""{WITH_BUCKETS}, counted AS (SELECT * FROM wide WHERE flow_today IS NOT NULL), filled AS (
    SELECT container_id, timestamp,
        last_value(flow_today IGNORE NULLS) OVER (PARTITION BY container_id ORDER BY timestamp) AS flow_today
    FROM {slot_grid_sql("counted")} LEFT JOIN counted USING (container_id, timestamp)
), rates AS (
    SELECT * EXCLUDE (change), CASE WHEN change < 0 THEN change / 15 ELSE change END AS prod_rate
    FROM (
        SELECT *, flow_today - lag(flow_today) OVER (PARTITION BY container_id ORDER BY timestamp) AS change
        FROM filled)
)
SELECT *, avg(prod_rate) OVER (PARTITION BY container_id ORDER BY timestamp ROWS 15 PRECEDING) AS prod_rate_4h_mean
FROM rates"""
