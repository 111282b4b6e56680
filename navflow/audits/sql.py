"""DuckDB SQL that states each audit's result; the tests compare the queries with it."""

from navflow.operators.sql import (
    CLASSIFIED_VIEWS,
    DENORMALIZE_PAGELINKS,
    DENORMALIZE_REDIRECTS,
    HUMAN_VIEWS,
    SOURCE_LABELS,
    TITLE_LANDINGS,
    TITLES_TO_IDS,
)
from navflow.plans.sql import JANUARY_VIEWS, PUBLISH_MONTH, PUBLISHABLE_VIEWS

RELEASE_CHECKS = """
SELECT release_month, lang, count(*) AS n_pairs, coalesce(sum(n), 0)::BIGINT AS n_requests,
    count(*) FILTER (prev IS NULL OR curr IS NULL OR type IS NULL OR n IS NULL) AS null_rows,
    count(*) FILTER (n <= 10) AS low_rows,
    count(*) FILTER (prev = curr) AS self_loops,
    count(*) FILTER (type NOT IN ('link', 'other', 'external')) AS unknown_types,
    count(*) FILTER (contains(curr, 'Talk:') OR contains(curr, 'User:')) AS namespace_leaks,
    count(*) - count(DISTINCT [prev, curr]) AS extra_rows,
    null_rows + low_rows + self_loops + unknown_types + extra_rows = 0 AS passed
FROM past_releases
GROUP BY 1, 2
"""

RESULT_TOTALS = """
SELECT release_month, lang, count(*) AS n_pairs, sum(n)::BIGINT AS n_requests
FROM past_releases GROUP BY ALL
"""

TOTALS_BY_TYPE = """
SELECT release_month, lang, type, count(*) AS n_pairs, sum(n)::BIGINT AS n_requests
FROM past_releases GROUP BY ALL
"""

EXTERNAL_TOTALS_BY_SOURCE = """
SELECT release_month, lang, prev, sum(n)::BIGINT AS n_requests
FROM past_releases WHERE type = 'external' GROUP BY ALL
"""

TOP_TRANSITIONS = """
SELECT release_month, lang,
    row_number() OVER (PARTITION BY release_month, lang ORDER BY n DESC, prev, curr)::INT AS rank,
    prev, curr, n
FROM past_releases
WHERE type = 'other' AND n IS NOT NULL
QUALIFY rank <= 10
"""

FIND_NAMESPACE_LEAKS = """
SELECT 'Talk:' AS pattern, * FROM past_releases WHERE contains(curr, 'Talk:')
UNION ALL
SELECT 'User:', * FROM past_releases WHERE contains(curr, 'User:')
"""

COUNT_REDIRECT_LEAKS = f"""
SELECT release_month, e.lang, side, count(r.lang) AS n_rows
FROM (
    SELECT *, unnest(['prev', 'curr']) AS side, unnest([prev, curr]) AS title FROM past_releases
) e
LEFT JOIN (SELECT * FROM ({DENORMALIZE_REDIRECTS}) WHERE rd_from_page_namespace = 0) r
    ON r.lang = e.lang AND rd_from_page_title = title
GROUP BY ALL
"""

KEY_UNIQUENESS = f"""
WITH keyed AS (
    SELECT lang, 'page_raw' AS table_name, page_id::VARCHAR AS key FROM page_raw
    UNION ALL SELECT lang, 'redirect_raw', rd_from FROM redirect_raw
    UNION ALL SELECT lang, 'redirect', rd_from_page_id FROM ({DENORMALIZE_REDIRECTS})
    UNION ALL SELECT lang, 'pagelinks_raw', concat_ws(' ', pl_from, pl_namespace, pl_title)
        FROM pagelinks_raw
), wanted AS (
    SELECT lang, unnest(['page_raw', 'redirect_raw', 'redirect', 'pagelinks_raw']) AS table_name
    FROM (SELECT DISTINCT lang FROM keyed)
)
SELECT lang, table_name, count(key) AS n_rows, count(DISTINCT key) AS n_keys,
    n_rows = n_keys AS is_unique
FROM wanted LEFT JOIN keyed USING (lang, table_name)
GROUP BY 1, 2
"""

REDIRECT_FAULTS = """
SELECT r.lang, r.rd_from AS page_id,
    CASE
        WHEN s.page_id IS NULL THEN 'no_source'
        WHEN t.page_id IS NULL THEN 'no_target'
        WHEN s.page_id = t.page_id THEN 'self'
        WHEN onward.rd_from IS NOT NULL THEN 'double'
        WHEN s.page_namespace = 0 AND t.page_namespace <> 0 THEN 'leaves_main'
        WHEN NOT s.page_is_redirect THEN 'unflagged'
    END AS fault
FROM redirect_raw r
LEFT JOIN page_raw s ON s.lang = r.lang AND s.page_id = r.rd_from
LEFT JOIN page_raw t
    ON t.lang = r.lang AND t.page_namespace = r.rd_namespace AND t.page_title = r.rd_title
LEFT JOIN redirect_raw onward ON onward.lang = r.lang AND onward.rd_from = t.page_id
WHERE fault IS NOT NULL
UNION ALL
SELECT p.lang, page_id, 'no_row'
FROM page_raw p ANTI JOIN redirect_raw r ON r.lang = p.lang AND rd_from = page_id
WHERE page_is_redirect
"""

# The second pattern is "/wiki/" with each character either plain or escaped.
COUNT_ARTICLE_REQUESTS = f"""
SELECT lang, year, month, day, hour, count(*) AS n_views,
    count(*) FILTER (
        regexp_full_match(uri_path, '([^%]|%[0-9A-Fa-f]{{2}})*')
        AND regexp_matches(uri_path, '(?s)(/|%2[Ff])(w|%77)(i|%69)(k|%6[Bb])(i|%69)(/|%2[Ff]).')
    ) AS n_article_requests
FROM ({HUMAN_VIEWS})
GROUP BY ALL
"""

LOG_DELIVERY_REPORT = """
SELECT webrequest_source, year, month, day, hour, count(*) AS n_rows,
    count(*) - count(DISTINCT request_id) AS n_repeats,
    count(*) - count(ts) AS n_untimed,
    count(*) FILTER (micros_late > 0) AS n_late,
    max(micros_late // 1000000) FILTER (micros_late > 0) AS max_late_seconds
FROM (
    SELECT *, epoch_us(make_timestamp(year, month, day, hour, 0, 0)) - epoch_us(ts) AS micros_late
    FROM webrequest
)
GROUP BY ALL
"""

REFERER_CLASS_AGREEMENT = f"""
SELECT lang, referer_class, origin, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY lang, referer_class) AS share
FROM ({CLASSIFIED_VIEWS})
GROUP BY 1, 2, 3
"""

STAGE_TOTALS = f"""
WITH raw_pairs AS (
    SELECT prev, curr, 1 AS n FROM ({JANUARY_VIEWS}) WHERE lang = 'en' AND day = 1
), title_pairs AS (
    SELECT prev, curr, count(*) AS n FROM raw_pairs GROUP BY ALL
), id_pairs AS (
    SELECT a.own_id, b.landing_id, NOT a.is_flagged AND b.lands_on_article AS are_articles, n
    FROM title_pairs
    JOIN ({TITLE_LANDINGS}) a ON a.lang = 'en' AND a.title = prev
    JOIN ({TITLE_LANDINGS}) b ON b.lang = 'en' AND b.title = curr
), merged AS (
    SELECT own_id, landing_id, are_articles, sum(n) AS n FROM id_pairs GROUP BY ALL
), totals(stage_no, stage, n_rows, n_requests) AS (
    SELECT 1, 'raw_pairs', count(*), sum(n) FROM raw_pairs
    UNION ALL SELECT 2, 'title_pairs', count(*), sum(n) FROM title_pairs
    UNION ALL SELECT 3, 'id_pairs', count(*), sum(n) FROM id_pairs
    UNION ALL SELECT 4, 'resolved', count(*), sum(n) FROM id_pairs
    UNION ALL SELECT 5, 'frequent', count(*), sum(n) FROM merged
    UNION ALL SELECT 6, 'typed', count(*), sum(n) FROM merged
    UNION ALL SELECT 7, 'result', count(*), sum(n) FROM merged
        WHERE are_articles AND own_id <> landing_id
)
SELECT * REPLACE (coalesce(n_requests, 0)::BIGINT AS n_requests) FROM totals
"""

DROPPED_TRAFFIC_REASONS = f"""
WITH judged AS (
    SELECT v.lang,
        CASE
            WHEN v.lang NOT IN (SELECT lang FROM page_raw) THEN 'no_snapshot'
            WHEN b.title IS NULL THEN 'unknown_curr'
            WHEN a.title IS NULL THEN 'unknown_prev'
            WHEN count(*) OVER (PARTITION BY v.lang, a.own_id, b.landing_id) <= 10 THEN 'rare_pair'
            WHEN a.own_id = b.landing_id THEN 'self_loop'
            WHEN a.is_flagged THEN 'redirect_prev'
            WHEN NOT b.lands_on_article THEN 'bad_target'
            ELSE 'published'
        END AS outcome
    FROM ({JANUARY_VIEWS}) v
    LEFT JOIN ({TITLE_LANDINGS}) a ON a.lang = v.lang AND a.title = prev
    LEFT JOIN ({TITLE_LANDINGS}) b ON b.lang = v.lang AND b.title = curr
)
SELECT lang, outcome, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM judged
GROUP BY 1, 2
"""

THRESHOLD_SENSITIVITY = f"""
WITH pairs AS (
    SELECT lang, type, prev, curr, count(*) AS n
    FROM ({PUBLISHABLE_VIEWS}) WHERE year = 2017 AND month = 1 GROUP BY ALL
)
SELECT lang, type, min_count, count(*) FILTER (n > min_count) AS n_pairs,
    sum(if(n > min_count, n, 0))::BIGINT AS n_requests, n_requests / sum(n) AS kept_share
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20, 50, 100]) AS min_count FROM pairs)
GROUP BY 1, 2, 3
"""

CLICKS_ON_REDIRECT_LINKS = f"""
SELECT p.lang, prev_id, curr_id, pl_from_page_title AS prev, pl_to_page_title AS curr, n
FROM ({TITLES_TO_IDS}) p
JOIN ({DENORMALIZE_PAGELINKS}) l
    ON l.lang = p.lang AND pl_from_page_id = prev_id AND pl_to_page_id = curr_id
WHERE pl_to_page_is_redirect AND NOT pl_from_page_is_redirect
"""

LOOKUP_TRANSITIONS = """
SELECT 'into' AS lookup, * FROM past_releases WHERE curr = 'Velmora_Basin'
UNION ALL
SELECT 'out_of', * FROM past_releases WHERE prev = 'Velmora_Basin'
UNION ALL
SELECT 'pair', * FROM past_releases WHERE prev = 'Velmora_Basin' AND curr = 'Tarn_of_Oskeld'
"""

LOOKUP_REDIRECT = f"""
SELECT lang, rd_from_page_title AS title, rd_from_page_id AS from_id, rd_to_page_id AS to_id,
    rd_to_page_namespace AS to_namespace, rd_to_page_title AS to_title,
    rd_to_page_is_redirect AS to_is_redirect
FROM ({DENORMALIZE_REDIRECTS})
WHERE rd_from_page_namespace = 0
  AND rd_from_page_title IN ('Velmora', 'Old_Velmora', 'Editing_guide', 'Velmora_Basin')
"""

LOOKUP_LINK = """
SELECT a.lang, from_title, to_title, a.page_id AS from_id, b.page_id AS to_id,
    count(pl_from) AS n_links
FROM (
    VALUES ('Velmora_Basin', 'Tarn_of_Oskeld'), ('Velmora_Basin', 'Oskeld'),
        ('Tarn_of_Oskeld', 'Velmora_Basin')
) asked(from_title, to_title)
JOIN page_raw a ON a.page_namespace = 0 AND a.page_title = from_title
JOIN page_raw b ON b.page_namespace = 0 AND b.page_title = to_title AND b.lang = a.lang
LEFT JOIN pagelinks_raw l
    ON l.lang = a.lang AND pl_from = a.page_id AND pl_namespace = 0 AND pl_title = to_title
GROUP BY ALL
"""

AUDIT_MONTH = f"""
WITH results AS MATERIALIZED ({PUBLISH_MONTH}), redirect_titles AS (
    SELECT [lang, rd_from_page_title] FROM ({DENORMALIZE_REDIRECTS})
    WHERE rd_from_page_namespace = 0
), tagged AS (
    SELECT lang, 'total' AS check_name, 'all' AS item, n FROM results
    UNION ALL SELECT lang, 'type', type, n FROM results
    UNION ALL SELECT lang, 'source', prev, n FROM results
    UNION ALL SELECT lang, 'redirect_leak', 'prev', n FROM results
        WHERE [lang, prev] IN (FROM redirect_titles)
    UNION ALL SELECT lang, 'redirect_leak', 'curr', n FROM results
        WHERE [lang, curr] IN (FROM redirect_titles)
    UNION ALL SELECT lang, 'namespace_leak', 'Talk:', n FROM results WHERE contains(curr, 'Talk:')
    UNION ALL SELECT lang, 'namespace_leak', 'User:', n FROM results WHERE contains(curr, 'User:')
), found AS (
    SELECT lang, check_name, item, count(*) AS n_rows, sum(n) AS amount FROM tagged GROUP BY ALL
    UNION ALL SELECT lang, 'keys', table_name, n_rows, n_keys FROM ({KEY_UNIQUENESS})
), items AS (
    SELECT 'keys' AS check_name, unnest(['page_raw', 'redirect_raw', 'redirect']) AS item
    UNION ALL SELECT 'total', 'all'
    UNION ALL SELECT 'type', unnest(['link', 'other', 'external'])
    UNION ALL SELECT 'source', unnest(list_value{SOURCE_LABELS})
    UNION ALL SELECT 'redirect_leak', unnest(['prev', 'curr'])
    UNION ALL SELECT 'namespace_leak', unnest(['Talk:', 'User:'])
)
SELECT lang, check_name, item, NULL::VARCHAR AS prev, NULL::VARCHAR AS curr,
    coalesce(n_rows, 0) AS n_rows, coalesce(amount, 0)::BIGINT AS amount
FROM (SELECT unnest(['ar', 'fa', 'en']) AS lang, * FROM items)
LEFT JOIN found USING (lang, check_name, item)
UNION ALL
SELECT lang, 'top_other', rank::VARCHAR, prev, curr, 1, n
FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, prev, curr) AS rank
    FROM results WHERE type = 'other'
)
WHERE rank <= 10
"""
