"""DuckDB reference queries that the tests use to verify graph analyses with a unique result."""

from navflow.analytics.sql import TITLE_VIEWS
from navflow.operators.sql import (
    ARRIVALS,
    ARTICLE_LINKS,
    ARTICLES,
    MOVE_FLOWS,
    SOURCE_LABELS,
)

RESOLVE_REDIRECT_CHAINS = """
WITH RECURSIVE steps AS (
    SELECT r.lang, rd_from, t.page_id AS target, t.page_title AS title
    FROM redirect_raw r
    JOIN page_raw s ON s.lang = r.lang AND s.page_id = rd_from
    LEFT JOIN page_raw t
        ON t.lang = r.lang AND t.page_namespace = rd_namespace AND t.page_title = rd_title
), walks AS (
    SELECT lang, rd_from AS page_id, target, title, [rd_from] AS seen FROM steps
    UNION ALL
    SELECT w.lang, page_id, s.target, s.title, list_append(seen, s.rd_from)
    FROM walks w JOIN steps s ON s.rd_from = w.target
    WHERE NOT list_contains(seen, w.target)
)
SELECT lang, page_id,
    if(target IS NULL, 'broken', if(list_contains(seen, target), 'cycle', 'resolved')) AS status,
    if(status = 'resolved', target, NULL) AS final_id,
    if(status = 'resolved', title, NULL) AS final_title,
    if(status = 'resolved', len(seen), NULL)::INT AS hops
FROM walks
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY page_id)
"""

REDIRECT_REPAIRS = f"""
SELECT lang, page_id, page_title, final_id, final_title, hops, coalesce(n_views, 0) AS n_views
FROM ({RESOLVE_REDIRECT_CHAINS})
JOIN page_raw USING (lang, page_id)
LEFT JOIN ({TITLE_VIEWS}) USING (lang, page_title)
WHERE hops > 1 AND page_namespace = 0 AND final_id IN (SELECT page_id FROM ({ARTICLES}))
"""

CLICK_DISTANCE = f"""
WITH RECURSIVE links AS MATERIALIZED ({ARTICLE_LINKS}),
reached(page_id, clicks) USING KEY (page_id) AS (
    SELECT page_id, 0 FROM ({ARTICLES}) WHERE page_title = 'Front_Page'
    UNION ALL
    SELECT DISTINCT to_id, clicks + 1
    FROM reached JOIN links ON from_id = page_id
    WHERE to_id NOT IN (SELECT page_id FROM recurring.reached)
)
SELECT lang, page_id, page_title, clicks FROM ({ARTICLES}) LEFT JOIN reached USING (page_id)
"""

LINK_BOWTIE = f"""
WITH RECURSIVE links AS MATERIALIZED ({ARTICLE_LINKS}),
reach AS (
    SELECT page_id AS a, page_id AS b FROM ({ARTICLES})
    UNION
    SELECT a, to_id FROM reach JOIN links ON from_id = b
), grouped AS MATERIALIZED (
    SELECT lang, page_id, page_title, min(there.b) AS group_id, count(*) AS group_size
    FROM ({ARTICLES})
    JOIN reach there ON there.a = page_id
    JOIN reach back ON back.a = there.b AND back.b = there.a
    GROUP BY ALL
), cores AS (
    SELECT lang, first(group_id ORDER BY group_size DESC, group_id) AS core FROM grouped GROUP BY 1
)
SELECT grouped.*,
    CASE
        WHEN group_id = core THEN 'core'
        WHEN page_id IN (SELECT a FROM reach JOIN cores ON b = core) THEN 'in'
        WHEN page_id IN (SELECT b FROM reach JOIN cores ON a = core) THEN 'out'
        ELSE 'apart'
    END AS zone
FROM grouped JOIN cores USING (lang)
"""

SOURCE_ATTRIBUTION = f"""
WITH RECURSIVE shares AS (
    SELECT lang, prev, curr, sum(n) / sum(sum(n)) OVER (PARTITION BY lang, curr) AS share
    FROM ({ARRIVALS}) GROUP BY 1, 2, 3
), walks AS (
    SELECT lang, curr AS title, prev AS source, 1 AS steps, share AS chance
    FROM shares WHERE prev IN {SOURCE_LABELS}
    UNION ALL
    SELECT w.lang, curr, source, steps + 1, sum(chance * share)
    FROM walks w JOIN shares s ON s.lang = w.lang AND prev = title
    WHERE steps < 10 AND prev NOT IN {SOURCE_LABELS}
    GROUP BY 1, 2, 3, 4
)
SELECT lang, title,
    sum(if(source = 'other-empty', chance, 0)) AS from_empty,
    sum(if(source = 'other-internal', chance, 0)) AS from_internal,
    sum(if(source = 'other-external', chance, 0)) AS from_external,
    sum(if(source = 'other-search', chance, 0)) AS from_search,
    sum(if(source = 'other-other', chance, 0)) AS from_other
FROM (SELECT DISTINCT lang, curr AS title FROM shares) LEFT JOIN walks USING (lang, title)
GROUP BY ALL
"""

NAVIGATION_COMPONENTS = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT lang, unnest([prev, curr]) AS a, unnest([curr, prev]) AS b FROM ({MOVE_FLOWS})
), labels(lang, title, component) USING KEY (lang, title) AS (
    SELECT DISTINCT lang, a, a FROM edges
    UNION ALL
    SELECT e.lang, b, min(sent.component)
    FROM labels sent
    JOIN edges e ON e.lang = sent.lang AND a = sent.title
    JOIN recurring.labels held ON held.lang = e.lang AND held.title = b
    WHERE sent.component < held.component
    GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY lang, component) AS component_size FROM labels
"""
