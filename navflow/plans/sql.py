"""DuckDB reference SQL for each batch job, used by the tests to validate the query results."""

from navflow.operators.sql import (
    CLASSIFIED_VIEWS,
    CLASSIFY_REFERER,
    HUMAN_VIEWS,
    RESOLVE_LINK_REDIRECTS,
    SOURCE_LABELS,
    TITLE_LANDINGS,
)
from navflow.sources.sql import LOAD_RELEASE_FILES, WRITE_TSV_TABLE

JANUARY_VIEWS = f"SELECT * FROM ({CLASSIFY_REFERER}) WHERE year = 2017 AND month = 1"

# Selects the publishable rows from a table named "views", each with its resolved transition.
_PUBLISHABLE = f"""
SELECT v.* REPLACE (b.landing_title AS curr),
    if(a.own_id < 0, 'external', if(l.lang IS NULL, 'other', 'link')) AS type
FROM views v
JOIN ({TITLE_LANDINGS}) a ON a.lang = v.lang AND a.title = v.prev
JOIN ({TITLE_LANDINGS}) b ON b.lang = v.lang AND b.title = v.curr
LEFT JOIN ({RESOLVE_LINK_REDIRECTS}) l
    ON l.lang = v.lang AND pl_from_page_id = a.own_id AND pl_to_page_id = b.landing_id
WHERE NOT a.is_flagged AND b.lands_on_article AND a.own_id <> b.landing_id
"""

PUBLISHABLE_VIEWS = f"WITH views AS ({CLASSIFY_REFERER}) {_PUBLISHABLE}"

MERGE_DAILY_COUNTS = f"""
SELECT lang, year, month, prev, curr, type, count(*) AS n
FROM ({PUBLISHABLE_VIEWS})
GROUP BY ALL HAVING count(*) > 10
"""

PUBLISH_MONTH = f"""
SELECT lang, prev, curr, type, n
FROM ({MERGE_DAILY_COUNTS})
WHERE year = 2017 AND month = 1 AND lang IN ('ar', 'fa', 'en')
"""

BUILD_TRANSITIONS = (
    f"SELECT prev, curr, type, n FROM ({PUBLISH_MONTH}) WHERE lang = 'en'"
)

PUBLISH_ARCHIVE = rf"""
WITH exported AS (
    SELECT release_month, lang,
        array_to_string([if(f = '\N', '', f) FOR f IN string_split(line, chr(9))], chr(9)) AS line
    FROM ({WRITE_TSV_TABLE})
)
SELECT release_month, lang, count(line) AS n_lines,
    coalesce(sum(strlen(line) + 1), 0)::BIGINT AS n_bytes,
    coalesce(sum(('0x' || md5(line)[:12])::BIGINT), 0)::VARCHAR AS checksum, 'ok' AS status
FROM (SELECT DISTINCT release_month, lang FROM past_releases)
LEFT JOIN exported USING (release_month, lang)
GROUP BY release_month, lang
"""

REISSUE_MONTH = f"""
SELECT lang, prev, curr, type, count(*) AS n_before,
    if(count(DISTINCT request_id) > 10, count(DISTINCT request_id), NULL) AS n_after,
    if(n_after IS NULL, 'withdrawn', if(n_after < n_before, 'lowered', 'same')) AS change
FROM ({PUBLISHABLE_VIEWS})
WHERE year = 2017 AND month = 1 AND lang IN ('ar', 'fa', 'en')
GROUP BY 1, 2, 3, 4 HAVING count(*) > 10
"""

EXPIRE_REQUEST_LOG = f"""
SELECT request_id, year, month, day, ts, referer, referer_class, uri_path,
    pageview_info['page_title'] AS page_title
FROM webrequest
WHERE make_date(year, month, day) >= '2017-01-16'
UNION ALL
SELECT request_id, year, month, day, NULL,
    CASE origin
        WHEN 'other-empty' THEN NULL
        WHEN 'page' THEN 'https://' || host || '/wiki/' || prev
        ELSE 'https://' || host || '/'
    END,
    referer_class, NULL, curr
FROM ({CLASSIFIED_VIEWS})
WHERE make_date(year, month, day) < '2017-01-16'
"""

RUN_JOB = f"""
SELECT prev, curr, type, count(*) AS n
FROM ({PUBLISHABLE_VIEWS})
WHERE lang = 'ar' AND make_date(year, month, day) BETWEEN '2016-12-26' AND '2017-01-25'
GROUP BY ALL HAVING count(*) > 10
"""

LOAD_SNAPSHOTS = """
WITH edges AS (
    SELECT 'redirect' AS kind, * FROM redirect_raw r(source, namespace, title, lang)
    UNION ALL
    SELECT 'pagelinks', * FROM pagelinks_raw
), dumped AS (
    SELECT lang || '_page' AS table_name, page_id AS stored_source FROM page_raw
    UNION ALL
    SELECT e.lang || '_' || kind, if(t.page_id IS NULL, NULL, s.page_id)
    FROM edges e
    LEFT JOIN page_raw s ON s.lang = e.lang AND s.page_id = source
    LEFT JOIN page_raw t ON (t.lang, t.page_namespace, t.page_title) = (e.lang, namespace, title)
), named AS (
    SELECT lang || unnest(['_page', '_redirect', '_pagelinks']) AS table_name
    FROM (VALUES ('ar'), ('fa'), ('en')) editions(lang)
)
SELECT table_name, count(dumped.table_name) AS raw_rows, count(stored_source) AS stored_rows,
    count(DISTINCT stored_source) AS n_sources
FROM named LEFT JOIN dumped USING (table_name)
GROUP BY ALL
"""

RUN_BACKLOG = f"""
WITH checked AS (
    SELECT *,
        try_cast(start_day AS DATE) AS first_day, try_cast(stop_day AS DATE) AS last_day,
        regexp_full_match(table_name, '[a-z0-9_]+')
            AND lang IN (SELECT lang FROM page_raw)
            AND first_day::VARCHAR = start_day AND last_day::VARCHAR = stop_day
            AND first_day <= last_day AS is_valid
    FROM job_runs
), runs AS (
    SELECT *,
        CASE
            WHEN is_valid IS NOT TRUE THEN 'rejected'
            WHEN run_id < max(run_id) FILTER (is_valid) OVER (PARTITION BY table_name)
                THEN 'replaced'
            ELSE 'stored'
        END AS status
    FROM checked
), stored AS (
    SELECT run_id, count(*) AS n
    FROM runs JOIN ({PUBLISHABLE_VIEWS}) USING (lang)
    WHERE make_date(year, month, day) BETWEEN first_day AND last_day
    GROUP BY run_id, min_count, prev, curr HAVING count(*) > coalesce(min_count, 10)
)
SELECT run_id, table_name, status,
    if(status = 'stored', count(n), NULL) AS n_pairs,
    if(status = 'stored', coalesce(sum(n), 0), NULL)::BIGINT AS n_requests
FROM runs LEFT JOIN stored USING (run_id)
GROUP BY run_id, table_name, status
"""

MERGE_LATE_REQUESTS = f"""
SELECT lang, ts::DATE AS view_date, curr AS page_title, count(*) AS n,
    count(*) FILTER (make_date(year, month, day) > ts::DATE) AS n_late,
    CASE n_late WHEN 0 THEN 'unchanged' WHEN n THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT DISTINCT request_id, lang, ts, curr, year, month, day FROM ({HUMAN_VIEWS}))
WHERE ts IS NOT NULL AND curr IS NOT NULL
GROUP BY 1, 2, 3
"""

RESTATE_RELEASES = f"""
SELECT release_month, r.lang, a.landing_title AS prev, b.landing_title AS curr,
    if(a.own_id < 0, 'external', if(l.lang IS NULL, 'other', 'link')) AS type,
    sum(n)::BIGINT AS n, count(*) AS n_rows
FROM past_releases r
JOIN ({TITLE_LANDINGS}) a ON a.lang = r.lang AND a.title = r.prev
JOIN ({TITLE_LANDINGS}) b ON b.lang = r.lang AND b.title = r.curr
LEFT JOIN ({RESOLVE_LINK_REDIRECTS}) l
    ON l.lang = r.lang AND pl_from_page_id = a.landing_id AND pl_to_page_id = b.landing_id
WHERE r.n > 0 AND b.own_id > 0 AND a.landing_id <> b.landing_id
  AND a.lands_on_article AND b.lands_on_article
GROUP BY 1, 2, 3, 4, 5
"""

DECODED_TRANSITIONS = f"""
WITH views AS (
    SELECT lang, curr, as_sent,
        if(regexp_full_match(as_sent, '([^%]|%[0-9A-Fa-f]{{2}})*'),
           coalesce(try(url_decode(as_sent)), as_sent), as_sent) AS prev
    FROM (SELECT lang, curr, prev AS as_sent FROM ({JANUARY_VIEWS}))
)
SELECT lang, prev, curr, type, count(*) AS n, count(*) FILTER (prev <> as_sent) AS n_recovered
FROM ({_PUBLISHABLE})
GROUP BY ALL HAVING count(*) > 10
"""

CONSOLIDATE_ARCHIVE = f"""
WITH pooled AS (
    SELECT release_month, lang, prev, curr, type, n FROM past_releases
    UNION ALL
    SELECT replace(table_name[:7], '_', '-'), table_name[9:], prev, curr, type, n
    FROM ({LOAD_RELEASE_FILES})
    WHERE status = 'ok' AND regexp_full_match(table_name, '(?s)[0-9]{{4}}_[0-9]{{2}}_.+')
)
SELECT release_month, lang, prev, curr, min(type) AS type, min(n) AS n, count(*) AS n_copies
FROM pooled p
WHERE prev <> '' AND curr <> '' AND prev <> curr AND p.n > 10
  AND if(prev IN {SOURCE_LABELS}, p.type = 'external', p.type IN ('link', 'other'))
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT (p.type, p.n)) = 1
"""
