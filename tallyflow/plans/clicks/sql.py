"""Reference DuckDB SQL for the click queries, run against views named after the input tables."""

CLICK_TIME = r"""CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND timestamp NOT LIKE '0000%' THEN try_cast(timestamp AS TIMESTAMP) END"""

_FIELDS = "click_id, user_id, timestamp, url, country, city, browser, os, device"

WITH_MESSAGES = f"""
WITH decoded AS (
    SELECT *, {CLICK_TIME} AS ts FROM (
        SELECT msg_partition, msg_offset, arrival_ts, value, f[1] AS click_id, f[2] AS user_id,
            f[3] AS timestamp, f[4] AS url, f[5] AS country, f[6] AS city, f[7] AS browser, f[8] AS os,
            f[9] AS device, CAST(len(f) - 9 AS INTEGER) AS extra_fields
        FROM (SELECT DISTINCT *, string_split(value, ',') AS f FROM click_lines)
        WHERE msg_error IS NULL AND len(f) >= 9)
), winners AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (
        PARTITION BY click_id ORDER BY arrival_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)"""

_CLICKS = f"""clicks AS (
    SELECT *, {CLICK_TIME} AS ts FROM (
        SELECT click_id, click_data.user_id, click_data.timestamp, click_data.url, geo_data.country,
            geo_data.city, user_agent_data.browser, user_agent_data.os, user_agent_data.device
        FROM click_store)
), tracked AS (
    SELECT * FROM clicks WHERE ts IS NOT NULL AND user_id <> ''
)"""

_TRANSITIONS = f"""{_CLICKS}, moves AS (
    SELECT user_id, url AS from_url, lead(url) OVER w AS to_url,
        date_diff('microsecond', ts, lead(ts) OVER w) / 1e6 AS seconds
    FROM tracked WHERE url <> ''
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, click_id)
    QUALIFY seconds < 1800
)"""

WITH_UPSERTED_CLICKS = f"""{WITH_MESSAGES}, {_CLICKS}, upserted AS (
    SELECT {_FIELDS} FROM winners
    UNION ALL
    SELECT {_FIELDS} FROM clicks ANTI JOIN winners USING (click_id)
)"""

_CLICKS_WITH_NEXT = """followed AS (
    SELECT * FROM clicks LEFT JOIN (
        SELECT click_id, lead(click_id) OVER w AS next_click_id,
            date_diff('microsecond', ts, lead(ts) OVER w) / 1e6 AS time_spent
        FROM clicks WHERE ts IS NOT NULL AND user_id <> ''
        WINDOW w AS (PARTITION BY user_id ORDER BY ts, click_id)) USING (click_id)
)"""

_MEASURES = """count(*) AS num_clicks, count(DISTINCT user_id) AS num_unique_users,
    avg(time_spent) FILTER (NOT isnan(time_spent)) AS avg_time_spent"""

REPORT_OF_CLICKS = f"{_CLICKS_WITH_NEXT} SELECT url, country, {_MEASURES} FROM followed GROUP BY url, country"

CLICK_TOPIC_PUBLISH = f"""
WITH {_CLICKS}, records AS (
    SELECT click_id, concat(click_id, ',', user_id, ',', timestamp, ',', url, ',', country, ',', city, ',',
            browser, ',', os, ',', device) AS line,
        NOT regexp_matches(concat({_FIELDS}), '[,\\r\\n]') AS published
    FROM clicks
)
SELECT click_id, CASE WHEN published THEN line END AS value, published FROM records"""

CLICK_DECODE = f"""{WITH_MESSAGES}
SELECT msg_partition, msg_offset, arrival_ts, {_FIELDS}, ts, extra_fields FROM decoded"""

CLICK_QUARANTINE = """
SELECT msg_partition, msg_offset, arrival_ts, value, msg_error,
    CASE WHEN msg_error IS NOT NULL THEN 'transport_error' WHEN value IS NULL THEN 'null_payload'
        ELSE 'too_few_fields' END AS reason,
    CAST(len(string_split(value, ',')) AS INTEGER) AS field_count, count(*) AS deliveries
FROM click_lines
WHERE msg_error IS NOT NULL OR value IS NULL OR len(string_split(value, ',')) < 9
GROUP BY ALL"""

CLICK_LOG_COMPACTION = f"""{WITH_MESSAGES}
SELECT click_id, msg_partition, msg_offset, arrival_ts, value, versions, distinct_payloads, first_arrival_ts
FROM winners JOIN (
    SELECT click_id, count(*) AS versions, count(DISTINCT value) AS distinct_payloads,
        min(arrival_ts) AS first_arrival_ts
    FROM decoded GROUP BY click_id) USING (click_id)"""

TOPIC_OFFSET_AUDIT = """
WITH runs AS (
    SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) AS deliveries, count(*) - count(DISTINCT msg_offset) AS redeliveries,
        count(DISTINCT msg_offset) FILTER (msg_error IS NOT NULL) AS error_messages
    FROM (
        SELECT *, msg_offset - dense_rank() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run
        FROM click_lines)
    GROUP BY msg_partition, run
)
SELECT *,
    lead(first_offset) OVER (PARTITION BY msg_partition ORDER BY first_offset) - last_offset - 1 AS missing_after
FROM runs"""

CLICK_ARRIVAL_LAG = f"""{WITH_MESSAGES}
SELECT date_trunc('hour', arrival_ts) AS arrival_hour, count(*) AS messages, count(lag) AS timed_messages,
    quantile_cont(lag, 0.5) AS lag_median, quantile_cont(lag, 0.99) AS lag_p99, max(lag) AS lag_max
FROM (SELECT arrival_ts, date_diff('microsecond', ts, arrival_ts) / 1e6 AS lag FROM decoded)
GROUP BY ALL"""

CLICK_STORE_EXPORT = f"""
WITH {_CLICKS}
SELECT *, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text, CAST(ts AS DATE) AS click_date FROM clicks"""

CLICK_STORE_CELLS = f"""
WITH {_CLICKS}
UNPIVOT (
    SELECT click_id AS row_key, user_id AS "click_data:user_id", timestamp AS "click_data:timestamp",
        url AS "click_data:url", country AS "geo_data:country", city AS "geo_data:city",
        browser AS "user_agent_data:browser", os AS "user_agent_data:os", device AS "user_agent_data:device"
    FROM clicks)
ON COLUMNS(* EXCLUDE (row_key)) INTO NAME cell VALUE cell_value"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM c.{name} THEN '{name}' END"
    for name in _FIELDS.split(", ")[1:]
)

CLICK_STORE_CHANGES = f"""{WITH_MESSAGES}, {_CLICKS}
SELECT click_id,
    CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
    CASE WHEN is_new THEN '' ELSE differing END AS changed_fields, arrival_ts
FROM (
    SELECT w.click_id, w.arrival_ts, c.click_id IS NULL AS is_new, concat_ws(',', {_DIFFERING_FIELDS}) AS differing
    FROM winners w LEFT JOIN clicks c ON w.click_id = c.click_id)"""

CLICK_REPORT_INDEX = (
    f"SELECT url, country, {_MEASURES} FROM page_views GROUP BY url, country"
)

CLICK_STORE_REPORT = f"WITH {_CLICKS}, {REPORT_OF_CLICKS}"

REPORT_INDEX_CHANGES = f"""{WITH_UPSERTED_CLICKS}, counts AS (
    SELECT url, country, count(*) FILTER (NOT is_new) AS old_clicks, count(*) FILTER (is_new) AS new_clicks,
        count(DISTINCT user_id) FILTER (NOT is_new) AS old_unique_users,
        count(DISTINCT user_id) FILTER (is_new) AS new_unique_users
    FROM (
        SELECT url, country, user_id, false AS is_new FROM clicks
        UNION ALL SELECT url, country, user_id, true FROM upserted)
    GROUP BY url, country
)
SELECT url, country,
    CASE WHEN old_clicks = 0 THEN 'create' WHEN new_clicks = 0 THEN 'delete' ELSE 'update' END AS action,
    old_clicks, new_clicks, old_unique_users, new_unique_users
FROM counts WHERE old_clicks <> new_clicks OR old_unique_users <> new_unique_users"""

CLICK_REPORT_ROLLUP = f"""
SELECT 'url_country' AS grain, url, country, {_MEASURES} FROM page_views GROUP BY url, country
UNION ALL SELECT 'url', url, NULL, {_MEASURES} FROM page_views GROUP BY url
UNION ALL SELECT 'country', NULL, country, {_MEASURES} FROM page_views GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM page_views HAVING count(*) > 0"""

TOP_PAGES_BY_COUNTRY = """
SELECT country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY num_unique_users DESC, num_clicks DESC, url) AS INTEGER)
        AS place,
    url, num_unique_users, num_clicks, num_clicks / sum(num_clicks) OVER (PARTITION BY country) AS click_share
FROM (
    SELECT country, url, count(*) AS num_clicks, count(DISTINCT user_id) AS num_unique_users
    FROM page_views WHERE url <> '' GROUP BY ALL)
QUALIFY place <= 10"""

CLICK_TIME_SPENT = f"""
WITH {_CLICKS}, {_CLICKS_WITH_NEXT}
SELECT click_id, user_id, url, ts, next_click_id, time_spent FROM followed"""

CLICK_SESSIONS = f"""
WITH {_CLICKS}, marked AS (
    SELECT *, coalesce(ts >= lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM tracked WINDOW w AS (PARTITION BY user_id ORDER BY ts, click_id)
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
    date_diff('microsecond', min(ts), max(ts)) / 1e6 AS duration_seconds, count(*) AS num_clicks,
    count(DISTINCT url) AS distinct_pages, first(url ORDER BY ts, click_id) AS entry_url,
    last(url ORDER BY ts, click_id) AS exit_url
FROM (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY ts, click_id) AS visit FROM marked)
GROUP BY user_id, visit"""

FREQUENT_CLICK_PATHS = f"""
WITH RECURSIVE {_CLICKS}, steps AS (
    SELECT user_id, url, row_number() OVER w AS place, count_if(opens) OVER w AS visit
    FROM (
        SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts, click_id) + INTERVAL 30 MINUTE, true)
            AS opens
        FROM tracked WHERE url <> '')
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, click_id)
), followed AS (
    SELECT user_id, visit, place, [url] AS path FROM steps
    UNION ALL
    SELECT user_id, visit, steps.place, list_append(path, url) FROM followed JOIN steps USING (user_id, visit)
    WHERE steps.place = followed.place + 1 QUALIFY count(DISTINCT user_id) OVER (PARTITION BY path, url) >= 3
)
SELECT path, CAST(len(path) AS INTEGER) AS path_length, count(DISTINCT user_id) AS users,
    count(DISTINCT (user_id, visit)) AS visits
FROM followed WHERE len(path) >= 3 GROUP BY path"""

PAGE_TRANSITIONS = f"""
WITH {_TRANSITIONS}
SELECT from_url, to_url, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability, avg(seconds) AS avg_seconds
FROM moves GROUP BY from_url, to_url"""

CLICK_FUNNEL = f"""
WITH {_CLICKS}, product AS (
    SELECT user_id, min(ts) AS reached FROM tracked WHERE contains(url, '/product/') GROUP BY user_id
), cart AS (
    SELECT user_id, min(ts) AS reached, date_diff('microsecond', min(p.reached), min(ts)) / 1e6 AS took
    FROM tracked JOIN product p USING (user_id) WHERE contains(url, '/cart') AND ts > p.reached GROUP BY user_id
), checkout AS (
    SELECT user_id, date_diff('microsecond', min(c.reached), min(ts)) / 1e6 AS took
    FROM tracked JOIN cart c USING (user_id) WHERE contains(url, '/checkout') AND ts > c.reached GROUP BY user_id
)
SELECT step, users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion, avg_seconds
FROM (
    SELECT 1 AS step, count(*) AS users, CAST(NULL AS DOUBLE) AS avg_seconds FROM product
    UNION ALL SELECT 2, count(*), avg(took) FROM cart
    UNION ALL SELECT 3, count(*), avg(took) FROM checkout)"""

USER_CLICK_BURSTS = f"""
WITH {_CLICKS}
SELECT user_id, count(*) AS num_clicks, max(burst) AS peak_clicks, first(ts ORDER BY burst DESC, ts) AS peak_time
FROM (
    SELECT user_id, ts,
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS burst
    FROM tracked)
GROUP BY user_id"""

AUDIENCE_BREAKDOWN = f"""
WITH {_CLICKS}
SELECT country, dimension, dimension_value, count(*) AS num_clicks, count(DISTINCT user_id) AS num_unique_users,
    count(*) / sum(count(*)) OVER (PARTITION BY country, dimension) AS click_share
FROM (
    SELECT country, user_id, unnest(['city', 'browser', 'os', 'device']) AS dimension,
        unnest([city, browser, os, device]) AS dimension_value
    FROM clicks)
GROUP BY country, dimension, dimension_value"""

USER_RETENTION = f"""
WITH {_CLICKS}, cohorts AS (
    SELECT user_id, CAST(date_trunc('week', min(ts)) AS DATE) AS cohort_week FROM tracked GROUP BY user_id
)
SELECT *, active_users / cohort_users AS retention FROM (
    SELECT cohort_week, CAST((CAST(ts AS DATE) - cohort_week) // 7 AS INTEGER) AS week_number,
        count(DISTINCT user_id) AS active_users, cohort_users
    FROM tracked JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users FROM cohorts)
        USING (user_id)
    GROUP BY ALL)"""

ROLLING_ACTIVE_USERS = f"""
WITH {_CLICKS}, days AS (SELECT DISTINCT country, user_id, CAST(ts AS DATE) AS click_date FROM tracked)
SELECT d.country, d.click_date,
    count(DISTINCT user_id) FILTER (u.click_date = d.click_date) AS users_1d,
    count(DISTINCT user_id) FILTER (u.click_date > d.click_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT country, click_date FROM days) d
JOIN days u ON u.country IS NOT DISTINCT FROM d.country AND u.click_date BETWEEN d.click_date - 27 AND d.click_date
GROUP BY ALL"""

PAGE_TIME_QUANTILES = """
SELECT url, count(*) AS timed_views, quantile_cont(time_spent, 0.5) AS p50, quantile_cont(time_spent, 0.9) AS p90,
    max(cap) AS p99, avg(least(time_spent, cap)) AS capped_mean
FROM (
    SELECT *, quantile_cont(time_spent, 0.99) OVER (PARTITION BY url) AS cap
    FROM page_views WHERE isfinite(time_spent) AND time_spent >= 0)
GROUP BY url"""

PAGE_RANK = f"""
WITH RECURSIVE {_TRANSITIONS}, nodes AS MATERIALIZED (
    SELECT url, count(*) OVER () AS n FROM (SELECT DISTINCT url FROM tracked WHERE url <> '')
), edges AS MATERIALIZED (
    SELECT from_url, to_url, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS part
    FROM moves WHERE from_url <> to_url GROUP BY from_url, to_url
), scores AS (
    SELECT 0 AS iteration, url, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, url, n, 0.15 / n + 0.85 * (coalesce(inflow, 0)
        + sum(CASE WHEN url IN (SELECT from_url FROM edges) THEN 0 ELSE score END) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT to_url, sum(score * part) AS inflow FROM scores JOIN edges ON url = from_url GROUP BY to_url)
        ON url = to_url
    WHERE iteration < 20
)
SELECT url, score FROM scores WHERE iteration = 20"""

PAGE_RECOMMENDATIONS = f"""
WITH {_TRANSITIONS}, seen AS (
    SELECT user_id, url, max(ts) AS ts FROM clicks WHERE user_id <> '' AND url <> '' GROUP BY ALL
), latest AS (
    SELECT user_id, first(url ORDER BY ts DESC NULLS LAST, url) AS from_url FROM seen GROUP BY user_id
), popular AS (
    SELECT url, CAST(count(*) * 50 AS DOUBLE) / (SELECT count(*) FROM seen) AS votes FROM seen GROUP BY url
), followers AS (
    SELECT from_url, to_url AS url, count(DISTINCT user_id) AS users FROM moves GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, url) AS INTEGER) AS place, url, score
FROM (
    SELECT user_id, url, coalesce(users, 0) + votes AS score
    FROM latest JOIN popular ON true LEFT JOIN followers USING (from_url, url) ANTI JOIN seen USING (user_id, url))
QUALIFY place <= 5"""

INTEREST_RECOMMENDATIONS = """
WITH known AS (
    SELECT user_id, url, row_number() OVER (PARTITION BY user_id ORDER BY min(ts) NULLS FIRST, url) AS number,
        count(*) OVER (PARTITION BY url) AS users
    FROM click_history WHERE user_id <> '' AND url <> '' GROUP BY user_id, url
), votes AS (
    SELECT a.url, b.url AS other, count(*) * 1000000 // a.users AS vote
    FROM known a JOIN known b ON a.user_id = b.user_id AND abs(a.number - b.number) BETWEEN 1 AND 10
    GROUP BY a.url, a.users, b.url
), scores AS (
    SELECT user_id, other AS url, CAST(sum(vote) AS DOUBLE) / 1000000 AS score
    FROM known JOIN votes USING (url) GROUP BY user_id, other
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, url) AS INTEGER) AS place, url, score
FROM scores ANTI JOIN known USING (user_id, url)
QUALIFY place <= 10"""
