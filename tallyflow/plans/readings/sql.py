"""DuckDB SQL equivalents of the reading queries, run against views named after the input tables."""

from tallyflow.plans.assets.points import METRICS
from tallyflow.plans.assets.sql import METRIC_LIST, WITH_ASSETS


def per_metric(template: str, separator: str = ", ") -> str:
    """Render a SQL template once per metric, substituting the metric name for `{m}`, and join the results."""
    return separator.join(template.format(m=metric) for metric in METRICS)


def bucket_ctes(condition: str = "true") -> str:
    """Build the `buckets` and `wide` CTEs from the readings that match `condition`."""
    return f"""buckets AS (
    SELECT point_id, time_bucket(INTERVAL 15 MINUTE, capture_date) AS timestamp, avg(value) AS value,
        count(*) AS readings
    FROM point_history h WHERE capture_date IS NOT NULL AND NOT isnan(value) AND {condition}
    GROUP BY ALL HAVING avg(h.value) < 10000
), wide AS (
    SELECT container_id, timestamp, {per_metric("max(value) FILTER (operation = '{m}') AS {m}")}
    FROM buckets JOIN uses USING (point_id) GROUP BY container_id, timestamp
)"""


def slot_grid_sql(table: str) -> str:
    """Build a subquery that generates every slot from each meter's first to last timestamp in `table`."""
    return f"""(
    SELECT container_id, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 15 MINUTE)) AS timestamp
    FROM {table} GROUP BY container_id)"""


WITH_BUCKETS = f"{WITH_ASSETS}, {bucket_ctes()}"

WITH_VALID_READINGS = """
WITH usable AS (
    SELECT * FROM point_history WHERE capture_date IS NOT NULL AND isfinite(value) AND value < 10000
), instants AS (
    SELECT point_id, capture_date, avg(value) AS value FROM usable GROUP BY ALL
)"""

_WITH_DAILY_CLOSES = f"""{WITH_BUCKETS}, closes AS (
    SELECT point_id, CAST(timestamp AS DATE) AS day, arg_max(value, timestamp) AS value, max(timestamp) AS closed_at
    FROM buckets GROUP BY ALL
)"""

READING_DOWNSAMPLE = (
    f"{WITH_BUCKETS} SELECT * FROM buckets SEMI JOIN uses USING (point_id)"
)

METER_READINGS_WIDE = f"{WITH_BUCKETS} SELECT * FROM wide"

OUTLIER_BUCKETS = """
SELECT point_id, time_bucket(INTERVAL 15 MINUTE, capture_date) AS timestamp, count(*) AS readings,
    count(*) FILTER (value >= 10000) AS high_readings, avg(value) AS mean_value, NOT avg(value) < 10000 AS dropped,
    avg(value) FILTER (value < 10000) AS mean_without_high
FROM point_history WHERE capture_date IS NOT NULL AND NOT isnan(value)
GROUP BY ALL HAVING high_readings > 0"""

READING_RESOLUTIONS = f"""{WITH_BUCKETS}
SELECT point_id, resolution, CAST(date_trunc(resolution, timestamp) AS TIMESTAMP) AS period_start,
    count(*) AS buckets, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    arg_min(value, timestamp) AS open_value, arg_max(value, timestamp) AS close_value
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS resolution FROM buckets) GROUP BY ALL"""

METER_GAP_FILL = f"""{WITH_BUCKETS}
SELECT container_id, timestamp, {per_metric("last_value({m} IGNORE NULLS) OVER w AS {m}")},
    CAST(list_count([{METRIC_LIST}]) AS INTEGER) AS fresh_metrics,
    date_diff('minute', least({per_metric("max(timestamp) FILTER (wide.{m} IS NOT NULL) OVER w")}), timestamp)
        AS max_age_minutes
FROM {slot_grid_sql("wide")} LEFT JOIN wide USING (container_id, timestamp)
WINDOW w AS (PARTITION BY container_id ORDER BY timestamp)"""

FLOW_RATE_INTERPOLATION = f"""{WITH_BUCKETS}, rates AS (SELECT * FROM wide WHERE flow_rate IS NOT NULL)
SELECT g.container_id, g.timestamp,
    CASE WHEN a.timestamp = g.timestamp THEN a.flow_rate ELSE a.flow_rate + (b.flow_rate - a.flow_rate)
        * date_diff('minute', a.timestamp, g.timestamp) / date_diff('minute', a.timestamp, b.timestamp) END
        AS flow_rate,
    a.timestamp <> g.timestamp AS interpolated
FROM {slot_grid_sql("rates")} g
ASOF JOIN rates a ON a.container_id = g.container_id AND a.timestamp <= g.timestamp
ASOF JOIN rates b ON b.container_id = g.container_id AND b.timestamp >= g.timestamp"""

TIME_WEIGHTED_MEANS = f"""{WITH_VALID_READINGS}, held AS (
    SELECT *, lead(capture_date) OVER (PARTITION BY point_id ORDER BY capture_date) AS held_to FROM instants
), parts AS (
    SELECT point_id, day, value,
        date_diff('microsecond', greatest(capture_date, day), least(held_to, day + INTERVAL 1 DAY)) / 1e6 AS seconds
    FROM (SELECT *, unnest(range(date_trunc('day', capture_date), held_to, INTERVAL 1 DAY)) AS day FROM held)
)
SELECT point_id, CAST(day AS DATE) AS reading_date, sum(seconds) AS covered_seconds,
    sum(value * seconds) / sum(seconds) AS weighted_mean
FROM parts GROUP BY ALL"""

STUCK_SENSOR_RUNS = f"""{WITH_VALID_READINGS}, numbered AS (
    SELECT *, lead(value) OVER w IS NULL AS is_last,
        row_number() OVER w - row_number() OVER (PARTITION BY point_id, value ORDER BY capture_date) AS run
    FROM (SELECT DISTINCT * FROM usable) WINDOW w AS (PARTITION BY point_id ORDER BY capture_date, value)
)
SELECT point_id, min(capture_date) AS run_start, max(capture_date) AS run_end, value, count(*) AS readings,
    bool_or(is_last) AS still_open
FROM numbered GROUP BY point_id, value, run HAVING readings >= 4 AND run_end >= run_start + INTERVAL 24 HOUR"""

WELL_PRESSURE_ASOF = f"""{WITH_VALID_READINGS}
SELECT container_id AS well_id, c.capture_date, c.value AS casing_pressure, t.capture_date AS tubing_time,
    t.value AS tubing_pressure, c.value - t.value AS spread
FROM wells w JOIN instants c ON c.point_id = w.casing_pressure
ASOF LEFT JOIN instants t ON t.point_id = w.tubing_pressure AND t.capture_date <= c.capture_date"""

READING_KEY_CHECK = """
SELECT point_id, capture_date,
    CASE WHEN capture_date IS NULL THEN 'null_key' WHEN count(DISTINCT value) > 1 THEN 'conflict' ELSE 'repeat' END
        AS violation,
    count(*) AS row_count, count(DISTINCT value) AS distinct_values,
    min(value) FILTER (NOT isnan(value)) AS min_value, max(value) FILTER (NOT isnan(value)) AS max_value
FROM (SELECT point_id, capture_date, coalesce(value, CAST('NaN' AS DOUBLE)) AS value FROM point_history)
GROUP BY point_id, capture_date HAVING count(*) > 1 OR capture_date IS NULL"""

METER_COVERAGE = f"""{WITH_BUCKETS}, slots AS (
    SELECT point_id, CAST(timestamp AS DATE) AS report_date, hour(timestamp) * 4 + minute(timestamp) // 15 AS slot
    FROM buckets
), days AS (
    SELECT point_id, report_date, count(*) AS n, greatest(max(gap), 95 - max(slot)) AS longest
    FROM (
        SELECT *, slot - 1 - lag(slot, 1, -1) OVER (PARTITION BY point_id, report_date ORDER BY slot) AS gap
        FROM slots)
    GROUP BY ALL
)
SELECT container_id, operation, report_date, CAST(coalesce(n, 0) AS INTEGER) AS measured_slots,
    coalesce(n, 0) / 96 AS coverage, CAST(coalesce(longest, 96) AS INTEGER) AS longest_gap_slots
FROM uses
JOIN (SELECT DISTINCT CAST(capture_date AS DATE) AS report_date FROM point_history)
    ON point_id IS NOT NULL AND report_date IS NOT NULL
LEFT JOIN days USING (point_id, report_date)"""

_CLIPPING_PASSES = ", ".join(f"""pass{iteration + 1} AS (
    SELECT * FROM pass{iteration} WINDOW w AS (PARTITION BY point_id)
    QUALIFY min(value) OVER w = max(value) OVER w OR abs(value - avg(value) OVER w) <= 3 * stddev_samp(value) OVER w
)""" for iteration in range(10))

READING_SIGMA_CLIP = f"""
WITH pass0 AS (
    SELECT point_id, value, count(*) OVER (PARTITION BY point_id) AS n FROM point_history WHERE isfinite(value)
), {_CLIPPING_PASSES}
SELECT point_id, count(*) AS kept, max(n) - count(*) AS removed, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM pass10 GROUP BY point_id"""

DAILY_VOLUME_RECONCILIATION = f"""{_WITH_DAILY_CLOSES}
SELECT *, reported_volume - counted_volume AS difference
FROM (
    SELECT container_id, day AS production_date, value AS counted_volume, closed_at AS counted_at
    FROM meters JOIN closes ON point_id = flow_today)
FULL JOIN (
    SELECT container_id, day - 1 AS production_date, value AS reported_volume
    FROM meters JOIN closes ON point_id = flow_yesterday) USING (container_id, production_date)"""

ROUTE_PRODUCTION_ROLLUP = f"""{_WITH_DAILY_CLOSES}, volumes AS (
    SELECT route, location, day AS production_date, value FROM meters JOIN closes ON point_id = flow_today
)
SELECT *, sum(volume) OVER (
    PARTITION BY grain, route, location, date_trunc('month', production_date) ORDER BY production_date)
    AS month_to_date
FROM (
    SELECT 'location' AS grain, route, location, production_date, count(*) AS meter_count, sum(value) AS volume
    FROM volumes GROUP BY ALL
    UNION ALL SELECT 'route', route, NULL, production_date, count(*), sum(value) FROM volumes GROUP BY ALL
    UNION ALL SELECT 'field', NULL, NULL, production_date, count(*), sum(value) FROM volumes GROUP BY ALL)"""

PRODUCTION_DECLINE_FORECAST = f"""{WITH_BUCKETS}, days AS (
    SELECT container_id, CAST(timestamp AS DATE) AS day, ln(median(flow_rate)) AS y
    FROM wide WHERE flow_rate > 0 GROUP BY ALL
)
SELECT container_id, min(day) AS first_date, CAST(count(*) AS INTEGER) AS days_used,
    exp(regr_intercept(y, x)) AS initial_rate, -regr_slope(y, x) AS daily_decline,
    exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 30)) AS forecast_rate
FROM (SELECT *, day - min(day) OVER (PARTITION BY container_id) AS x FROM days)
GROUP BY container_id HAVING count(*) >= 7"""

METER_DOWNTIME_LOSSES = f"""{WITH_BUCKETS}, rates AS (
    SELECT container_id, timestamp, flow_rate, min(timestamp) FILTER (flow_rate > 0)
        OVER (PARTITION BY container_id ORDER BY timestamp DESC) AS resumed_at
    FROM wide WHERE flow_rate >= 0
), stops AS (
    SELECT container_id, min(timestamp) AS stopped_at, resumed_at,
        date_diff('minute', stopped_at, coalesce(resumed_at, max(timestamp) + INTERVAL 15 MINUTE)) / 60 AS down_hours
    FROM rates WHERE flow_rate = 0 GROUP BY container_id, resumed_at
)
SELECT *, baseline_rate * down_hours / 24 AS lost_volume FROM (
    SELECT *, (
        SELECT median(flow_rate) FROM rates WHERE rates.container_id = stops.container_id AND flow_rate > 0
            AND timestamp >= stopped_at - INTERVAL 7 DAY AND timestamp < stopped_at) AS baseline_rate
    FROM stops)"""
