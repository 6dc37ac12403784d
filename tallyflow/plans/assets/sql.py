"""DuckDB reference SQL for the asset queries, over views named after the input tables."""

from tallyflow.plans.assets.points import METER_METRICS, METRICS, WELL_METRICS

METRIC_LIST = ", ".join(METRICS)

WITH_ASSETS = f"""
WITH RECURSIVE assets AS (
    SELECT m.container_id, container_name AS meter_name, route, location, meter_function, m.lat AS meters_lat,
        m.long AS meters_long, w.lat AS wells_lat, w.long AS wells_long, name AS wells_name, {METRIC_LIST}
    FROM meters m LEFT JOIN wells w ON well_id = w.container_id
), uses AS (
    SELECT container_id, unnest({list(METRICS)}) AS operation, unnest([{METRIC_LIST}]) AS point_id FROM assets
)"""

ASSET_COLUMNS = """container_id, meter_name, route, location, meter_function, meters_lat, meters_long,
    differential_pressure, static_pressure, flow_rate, flow_today, flow_yesterday, wells_lat, wells_long,
    wells_name, casing_pressure, tubing_pressure"""

METER_ASSETS = f"{WITH_ASSETS} SELECT {ASSET_COLUMNS} FROM assets"

ASSET_POINT_MAP = f"""{WITH_ASSETS}
SELECT * EXCLUDE ({METRIC_LIST}) FROM uses JOIN assets USING (container_id)"""

POINT_OWNERSHIP_CHECK = f"""{WITH_ASSETS}, named AS (
    SELECT point_id, count(*) AS n FROM (
        SELECT unnest([{", ".join(METER_METRICS)}]) AS point_id FROM meters
        UNION ALL SELECT unnest([{", ".join(WELL_METRICS)}]) FROM wells)
    WHERE point_id IS NOT NULL GROUP BY point_id
), fed AS (
    SELECT point_id, count(DISTINCT container_id) AS n FROM uses GROUP BY point_id
), heard AS (
    SELECT point_id, count(*) AS n, max(capture_date) AS last_capture FROM point_history GROUP BY point_id
)
SELECT point_id, coalesce(named.n, 0) AS definitions, coalesce(fed.n, 0) AS meters_fed,
    coalesce(heard.n, 0) AS readings, last_capture,
    CASE WHEN named.n IS NULL THEN 'unowned' WHEN fed.n IS NULL THEN 'unreachable'
        WHEN heard.n IS NULL THEN 'silent' WHEN named.n > 1 THEN 'shared' ELSE 'ok' END AS status
FROM named FULL JOIN heard USING (point_id) LEFT JOIN fed USING (point_id)"""

METER_GROUPS = f"""{WITH_ASSETS}, ties AS (
    SELECT container_id, 'point ' || point_id AS tie FROM uses
    UNION SELECT m.container_id, 'well ' || well_id FROM meters m JOIN wells w ON well_id = w.container_id
), reach AS (
    SELECT container_id, container_id AS other FROM meters
    UNION
    SELECT r.container_id, b.container_id
    FROM reach r JOIN ties a ON a.container_id = r.other JOIN ties b ON a.tie = b.tie
)
SELECT container_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY container_id"""

_HAS_POSITION = "lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)"

NEAREST_WELL = f"""
WITH nearest AS (
    SELECT m.container_id, w.container_id AS nearest_well_id,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(w.lat - m.lat) / 2), 2)
            + cos(radians(m.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.long - m.long) / 2), 2))))
            AS distance_km
    FROM (SELECT * FROM meters WHERE {_HAS_POSITION}) m
    JOIN (SELECT * FROM wells WHERE {_HAS_POSITION}) w ON w.lat BETWEEN m.lat - 0.05 AND m.lat + 0.05
    WHERE distance_km <= 5
    QUALIFY row_number() OVER (PARTITION BY m.container_id ORDER BY distance_km, w.container_id) = 1
)
SELECT container_id, well_id, nearest_well_id, distance_km, coalesce(well_id = nearest_well_id, false) AS agrees
FROM meters LEFT JOIN nearest USING (container_id)"""
