"""DuckDB SQL equivalents of the series queries, run against views named after the input tables."""

from tallyflow.operators.calculations import get_target_columns
from tallyflow.plans.assets.points import DESCRIPTIONS
from tallyflow.plans.assets.sql import ASSET_COLUMNS, METRIC_LIST, WITH_ASSETS
from tallyflow.plans.readings.sql import WITH_BUCKETS, bucket_ctes, per_metric
from tallyflow.plans.series.settings import STANDARD_CALCULATIONS

_ORIGIN = "TIMESTAMP '2006-01-01'"
_CURSOR = "(SELECT max(end_date) FROM load_audit)"
_METER_WINDOW = "WINDOW w AS (PARTITION BY container_id ORDER BY timestamp)"
_ELAPSED_MINUTES = "date_diff('microsecond', lag(timestamp) OVER w, timestamp) / 6e7"
_CALCULATED_COLUMNS = get_target_columns(STANDARD_CALCULATIONS)
ROUNDED_CALCULATIONS = ", ".join(
    f"{name}::DECIMAL(38, 8)::DECIMAL(38, 2) AS {name}" for name in _CALCULATED_COLUMNS
)

_BASE_COLUMNS = f"{ASSET_COLUMNS}, timestamp"

_STORED_CTE = f"""stored AS (
    SELECT * REPLACE ({per_metric("CASE WHEN NOT isnan({m}) THEN {m} END AS {m}")}) FROM meter_series
)"""


def _calculation_ctes(table: str) -> str:
    return f"""rates AS (
    SELECT *, CASE WHEN flow_delta < 0 THEN flow_delta / time_diff_minutes ELSE flow_delta END AS prod_rate
    FROM (
        SELECT *, {_ELAPSED_MINUTES} AS time_diff_minutes, flow_today - lag(flow_today IGNORE NULLS) OVER w AS flow_delta
        FROM {table} {_METER_WINDOW})
), calculated AS (
    SELECT *, avg(differential_pressure) OVER (w ROWS 1 PRECEDING) AS diff_pres_30mean,
        stddev_samp(differential_pressure) OVER (w ROWS 1 PRECEDING) AS diff_pres_30std,
        avg(prod_rate) OVER (w ROWS 15 PRECEDING) AS prod_rate_4h_mean,
        avg(prod_rate) OVER (w ROWS 47 PRECEDING) AS prod_rate_12h_mean
    FROM rates {_METER_WINDOW}
)"""


def _with_load(
    first_slot: str,
    last_slot: str,
    reading_filter: str,
    context_sql: str = "SELECT * FROM wide LIMIT 0",
) -> str:
    """Build a WITH clause defining `loaded`: one load's rows, from the filtered readings and lookback context."""
    return f"""{WITH_ASSETS}, {bucket_ctes(reading_filter)}, context AS ({context_sql}), seed AS (
    SELECT * FROM context QUALIFY timestamp = max(timestamp) OVER (PARTITION BY container_id)
), carried AS (
    SELECT container_id, timestamp, {per_metric("last_value({m} IGNORE NULLS) OVER w AS {m}")}
    FROM (
        SELECT container_id, unnest(generate_series({first_slot}, {last_slot}, INTERVAL 15 MINUTE)) AS timestamp
        FROM meters)
    LEFT JOIN wide USING (container_id, timestamp) {_METER_WINDOW}
), filled AS (
    SELECT container_id, c.timestamp, {per_metric("coalesce(c.{m}, seed.{m}) AS {m}")}
    FROM carried c LEFT JOIN seed USING (container_id)
    UNION ALL SELECT container_id, timestamp, {METRIC_LIST} FROM context
), {_calculation_ctes("filled")}, loaded AS (
    SELECT * FROM calculated JOIN (SELECT * EXCLUDE ({METRIC_LIST}) FROM assets) USING (container_id)
    WHERE timestamp >= {first_slot}
)"""


_UNROUNDED_ROWS = (
    f"SELECT {_BASE_COLUMNS}, {', '.join(_CALCULATED_COLUMNS)} FROM loaded"
)

_APPEND_WINDOW = (
    f"{_CURSOR} + INTERVAL 15 MINUTE",
    f"{_CURSOR} + INTERVAL 30 DAY",
    f"capture_date > {_CURSOR} AND capture_date <= {_CURSOR} + INTERVAL 30 DAY",
)

_APPEND_CONTEXT = f"""
    WITH {_STORED_CTE} SELECT * FROM stored WHERE timestamp <= {_CURSOR}
    QUALIFY timestamp > {_CURSOR} - INTERVAL 12 HOUR OR timestamp = max(timestamp) OVER (PARTITION BY container_id)"""

METER_SERIES_REFRESH = (
    _with_load(
        _ORIGIN,
        "TIMESTAMP '2006-01-31'",
        f"capture_date > {_ORIGIN} AND capture_date <= TIMESTAMP '2006-01-31'",
    )
    + _UNROUNDED_ROWS
)

METER_SERIES_APPEND = _with_load(*_APPEND_WINDOW, _APPEND_CONTEXT) + _UNROUNDED_ROWS

METER_SERIES_APPEND_COLD = _with_load(*_APPEND_WINDOW) + _UNROUNDED_ROWS

METER_SERIES_CATCH_UP = f"""{_with_load(_ORIGIN, "TIMESTAMP '2006-03-04 23:45:00'", "true")}
SELECT {_BASE_COLUMNS}, {ROUNDED_CALCULATIONS} FROM loaded"""

METER_SERIES_RESTART = f"""{_with_load(*_APPEND_WINDOW, _APPEND_CONTEXT)}, {_STORED_CTE}
SELECT *, max(timestamp) OVER () AS audit_end_date FROM (
    SELECT container_id, timestamp, {METRIC_LIST} FROM stored
    UNION ALL
    SELECT container_id, timestamp, {METRIC_LIST} FROM loaded ANTI JOIN stored USING (container_id, timestamp))"""

SERIES_LOAD_CONTEXT = f"""
SELECT container_id, timestamp, {METRIC_LIST} FROM ({_APPEND_CONTEXT}) SEMI JOIN meters USING (container_id)"""

LOAD_AUDIT_UPSERT = f"""
SELECT min(timestamp) AS start_date, max(timestamp) AS end_date, count(*) AS row_count,
    {_CURSOR} AS previous_end_date, count(*) FILTER (coalesce(timestamp > {_CURSOR}, true)) AS rows_after_cursor,
    CASE WHEN EXISTS (FROM load_audit) THEN 'update' ELSE 'insert' END AS action
FROM meter_series"""

SERIES_CALC_BACKFILL = f"""
WITH {_STORED_CTE}, {_calculation_ctes("stored")} SELECT container_id, timestamp, {ROUNDED_CALCULATIONS} FROM calculated"""

SERIES_PRODUCTION_RATE = f"""
WITH {_STORED_CTE}, {_calculation_ctes("stored")}
SELECT container_id, timestamp, time_diff_minutes, flow_delta, prod_rate FROM rates"""

LATE_READING_MERGE = f"""{WITH_BUCKETS}, {_STORED_CTE}
SELECT container_id, timestamp, {per_metric("coalesce(late.{m}, stored.{m}) AS {m}")},
    CASE WHEN late.timestamp IS NULL THEN 'kept' WHEN stored.timestamp IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM stored FULL JOIN (SELECT * FROM wide WHERE timestamp <= {_CURSOR}) late USING (container_id, timestamp)"""

_SYNCED_COLUMNS = ", ".join(
    f"CASE WHEN a.container_id IS NULL THEN s.{d} ELSE a.{d} END AS {d}"
    for d in DESCRIPTIONS
)
_ANY_ATTRIBUTE_CHANGED = " OR ".join(
    f"a.{d} IS DISTINCT FROM s.{d}" for d in DESCRIPTIONS
)

SERIES_ATTRIBUTE_SYNC = f"""{WITH_ASSETS}
SELECT s.container_id, timestamp, {_SYNCED_COLUMNS}, a.container_id IS NOT NULL AND ({_ANY_ATTRIBUTE_CHANGED}) AS changed
FROM meter_series s LEFT JOIN assets a ON a.container_id = s.container_id"""

SERIES_SORTED_REWRITE = f"""
WITH {_STORED_CTE}
SELECT CAST(timestamp AS DATE) AS series_date, count(*) AS row_count, count(DISTINCT container_id) AS meter_count,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
    {per_metric("count({m})", " + ")} AS reading_count
FROM stored GROUP BY series_date"""

SERIES_GAP_CHECK = f"""
WITH slots AS (
    SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS slot, count(*) OVER () AS slots
    FROM (
        SELECT min(timestamp) AS earliest, unnest(
            generate_series(time_bucket(INTERVAL 15 MINUTE, min(timestamp)), {_CURSOR}, INTERVAL 15 MINUTE))
            AS timestamp
        FROM meter_series)
    WHERE timestamp >= earliest
), missing AS (
    SELECT *, slot - row_number() OVER w AS run
    FROM meters JOIN slots ON true ANTI JOIN meter_series USING (container_id, timestamp) {_METER_WINDOW}
)
SELECT container_id, min(timestamp) AS first_missing, max(timestamp) AS last_missing, count(*) AS missing_slots,
    CASE WHEN count(*) = slots THEN 'absent' WHEN min(slot) = 1 THEN 'leading'
        WHEN max(slot) = slots THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM missing GROUP BY container_id, run, slots"""

SERIES_GAP_REPAIR = f"""{WITH_BUCKETS}, {_STORED_CTE}, slots AS (
    SELECT container_id, first_missing,
        unnest(generate_series(first_missing, last_missing, INTERVAL 15 MINUTE)) AS timestamp
    FROM ({SERIES_GAP_CHECK})
), filled AS (
    SELECT s.container_id, s.timestamp, wide.timestamp IS NOT NULL AS is_measured,
        {per_metric("coalesce(last_value(wide.{m} IGNORE NULLS) OVER gap, seed.{m}) AS {m}")}
    FROM slots s
    LEFT JOIN wide ON wide.container_id = s.container_id AND wide.timestamp = s.timestamp
    LEFT JOIN stored seed
        ON seed.container_id = s.container_id AND seed.timestamp = first_missing - INTERVAL 15 MINUTE
    WINDOW gap AS (PARTITION BY s.container_id, first_missing ORDER BY s.timestamp)
)
SELECT container_id, timestamp, {METRIC_LIST}, 'stored' AS origin FROM stored
UNION ALL
SELECT container_id, timestamp, {METRIC_LIST},
    CASE WHEN is_measured THEN 'measured' WHEN coalesce({METRIC_LIST}) IS NULL THEN 'empty' ELSE 'carried' END
FROM filled"""

ASSET_CATALOG_LOAD = f"""{WITH_BUCKETS}, filled AS (
    SELECT container_id, name, lat, long, last_value(casing.value IGNORE NULLS) OVER w AS casing_pressure,
        last_value(tubing.value IGNORE NULLS) OVER w AS tubing_pressure, grid.timestamp
    FROM (
        SELECT *, unnest(generate_series({_ORIGIN}, TIMESTAMP '2006-03-04 23:45:00', INTERVAL 15 MINUTE)) AS timestamp
        FROM wells) grid
    LEFT JOIN buckets casing ON casing.point_id = grid.casing_pressure AND casing.timestamp = grid.timestamp
    LEFT JOIN buckets tubing ON tubing.point_id = grid.tubing_pressure AND tubing.timestamp = grid.timestamp
    WINDOW w AS (PARTITION BY container_id ORDER BY grid.timestamp)
)
SELECT *, CAST(NULL AS VARCHAR) AS note,
    CAST(CAST(avg(casing_pressure) OVER (w ROWS 15 PRECEDING) AS DECIMAL(38, 8)) AS DECIMAL(38, 2)) AS casing_4h_mean
FROM filled {_METER_WINDOW}"""

LOAD_READING_ACCOUNTING = f"""{WITH_ASSETS}, numbered AS (
    SELECT point_id, capture_date, CASE WHEN NOT isnan(value) THEN value END AS value,
        CASE WHEN capture_date > {_ORIGIN}
            THEN CAST((date_diff('microsecond', {_ORIGIN}, capture_date) - 1) // 2592000000000 + 1 AS INTEGER)
        END AS load_number
    FROM point_history
), fates AS (
    SELECT *, CASE
        WHEN capture_date IS NULL THEN 'no_time'
        WHEN load_number IS NULL THEN 'before_origin'
        WHEN point_id NOT IN (SELECT point_id FROM uses WHERE point_id IS NOT NULL) THEN 'unowned'
        WHEN value IS NULL THEN 'no_value'
        WHEN load_number > 1 AND capture_date < {_ORIGIN} + to_days(30 * (load_number - 1)) + INTERVAL 15 MINUTE
            THEN 'boundary_lost'
        WHEN NOT avg(value) OVER (PARTITION BY point_id, load_number, time_bucket(INTERVAL 15 MINUTE, capture_date))
            < 10000 THEN 'over_ceiling'
        ELSE 'loaded' END AS fate
    FROM numbered
)
SELECT load_number, fate, count(*) AS readings, count(DISTINCT point_id) AS points FROM fates GROUP BY ALL"""

SERIES_LATEST_ROW = f"""
WITH {_STORED_CTE} SELECT * FROM stored QUALIFY timestamp = max(timestamp) OVER (PARTITION BY container_id)"""

SERIES_DAILY_SNAPSHOTS = f"""
WITH {_STORED_CTE}, cutoffs AS (
    SELECT container_id, unnest(generate_series(
        date_trunc('day', min(timestamp)) + INTERVAL 1 DAY,
        (SELECT max(timestamp) + INTERVAL 1 DAY FROM stored), INTERVAL 1 DAY)) AS cutoff
    FROM stored GROUP BY container_id
)
SELECT c.container_id, cutoff, timestamp, {METRIC_LIST}
FROM cutoffs c ASOF JOIN stored s ON s.container_id = c.container_id AND timestamp < cutoff"""

SERIES_CUSTOM_CALCS = f"""
WITH {_STORED_CTE}, rates AS (
    SELECT container_id, timestamp, time_diff_minutes,
        CASE WHEN change < 0 THEN change / time_diff_minutes ELSE change END AS casing_rate
    FROM (
        SELECT *, {_ELAPSED_MINUTES} AS time_diff_minutes,
            casing_pressure - lag(casing_pressure IGNORE NULLS) OVER w AS change
        FROM stored {_METER_WINDOW})
), rolled AS (
    SELECT *, avg(casing_rate) OVER (w ROWS 1 PRECEDING) AS casing_rate_mean,
        CASE WHEN count(casing_rate) OVER (w ROWS 95 PRECEDING) >= 8
            THEN stddev_samp(casing_rate) OVER (w ROWS 95 PRECEDING) END AS casing_rate_std
    FROM rates {_METER_WINDOW}
)
SELECT *, max(casing_rate_std) OVER (w ROWS 671 PRECEDING) AS casing_std_peak FROM rolled {_METER_WINDOW}"""

SERIES_ROLLING_REDUCERS = f"""
WITH {_STORED_CTE}, frames AS (
    SELECT container_id, timestamp,
        list(static_pressure) FILTER (static_pressure IS NOT NULL) OVER (w ROWS 15 PRECEDING) AS frame
    FROM stored {_METER_WINDOW}
)
SELECT container_id, timestamp, len(v) AS roll_count, list_sum(v) AS roll_sum, list_avg(v) AS roll_mean,
    list_product(v) AS roll_prod, list_min(v) AS roll_min, list_max(v) AS roll_max, list_median(v) AS roll_median,
    len(list_distinct(v)) AS roll_nunique
FROM (SELECT *, CASE WHEN len(frame) >= 4 THEN frame END AS v FROM frames)"""

SERIES_ROLLING_MOMENTS = f"""
WITH {_STORED_CTE}, frames AS (
    SELECT container_id, timestamp,
        list(differential_pressure) FILTER (differential_pressure IS NOT NULL) OVER (w ROWS 47 PRECEDING) AS v
    FROM stored {_METER_WINDOW}
), moments AS (
    SELECT *, len(v) AS n, list_avg(v) AS mean, list_stddev_samp(v) AS s, list_min(v) = list_max(v) AS flat
    FROM frames
)
SELECT container_id, timestamp, s * s AS roll_var, s AS roll_std, s / sqrt(n) AS roll_sem,
    CASE WHEN n < 3 THEN NULL WHEN flat THEN 0
        ELSE n / ((n - 1) * (n - 2)) * list_sum([pow((x - mean) / s, 3) FOR x IN v]) END AS roll_skew,
    CASE WHEN n < 4 THEN NULL WHEN flat THEN 0
        ELSE n * (n + 1) / ((n - 1) * (n - 2) * (n - 3)) * list_sum([pow((x - mean) / s, 4) FOR x IN v])
            - 3 * pow(n - 1, 2) / ((n - 2) * (n - 3)) END AS roll_kurt
FROM moments"""

PRESSURE_SPIKE_ALERTS = f"""
WITH {_STORED_CTE}
SELECT container_id, timestamp, differential_pressure, avg(differential_pressure) OVER b AS baseline_mean,
    stddev_samp(differential_pressure) OVER b AS baseline_std,
    (differential_pressure - baseline_mean) / baseline_std AS z_score
FROM stored WINDOW b AS (PARTITION BY container_id ORDER BY timestamp ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
QUALIFY count(differential_pressure) OVER b >= 12 AND abs(z_score) > 4
    AND min(differential_pressure) OVER b < max(differential_pressure) OVER b"""
