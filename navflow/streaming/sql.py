"""DuckDB reference queries that tests use to verify each streaming job's final output."""

from navflow.operators.sql import CLASSIFIED_VIEWS, HUMAN_VIEWS, SOURCE_LABELS
from navflow.plans.sql import MERGE_DAILY_COUNTS

STREAM_PAIR_COUNTS = f"""
SELECT lang, year, month, day, prev, curr, count(*) AS n FROM ({CLASSIFIED_VIEWS}) GROUP BY ALL
"""

STREAM_TRANSITIONS = MERGE_DAILY_COUNTS

STREAM_UNIQUE_REQUESTS = f"""
SELECT DISTINCT request_id, ts, lang, referer, curr AS page_title FROM ({HUMAN_VIEWS})
"""

STREAM_HOURLY_SOURCES = f"""
SELECT lang, date_trunc('hour', ts) AS hour_start,
    if(prev IN {SOURCE_LABELS}, prev, 'page') AS source, count(*) AS n_requests
FROM ({CLASSIFIED_VIEWS}) WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_TRENDING_TITLES = f"""
WITH counts AS (
    SELECT lang, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(hours_back) AS window_start,
        curr AS page_title, count(*) AS n_views
    FROM (SELECT lang, ts, curr, unnest([0, 6, 12, 18]) AS hours_back FROM ({HUMAN_VIEWS}))
    WHERE ts IS NOT NULL AND curr IS NOT NULL
    GROUP BY ALL
)
SELECT lang, window_start,
    row_number() OVER (PARTITION BY lang, window_start ORDER BY n_views DESC, page_title)::INT
        AS rank,
    page_title, n_views
FROM counts QUALIFY rank <= 10
"""

STREAM_THRESHOLD_CROSSINGS = f"""
SELECT lang, prev, curr, count(*) AS n, min(ts) AS first_ts, list(ts ORDER BY ts)[11] AS crossed_ts
FROM ({CLASSIFIED_VIEWS})
WHERE ts IS NOT NULL AND curr IS NOT NULL
GROUP BY ALL HAVING count(*) > 10
"""
