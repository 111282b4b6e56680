"""DuckDB reference queries that the tests use to verify each report's output.

They favour obvious correctness over scalability, using brute force where that is simplest.
"""

from navflow.operators.sql import (
    ARRIVALS,
    ARTICLE_LINKS,
    ARTICLES,
    CLASSIFIED_VIEWS,
    DENORMALIZE_REDIRECTS,
    FILTER_MAIN_NAMESPACE,
    HUMAN_VIEWS,
    MOVE_FLOWS,
    MOVES,
    SOURCE_LABELS,
)

TITLE_VIEWS = f"""
SELECT lang, curr AS page_title, count(*) AS n_views
FROM ({HUMAN_VIEWS}) WHERE curr IS NOT NULL GROUP BY ALL
"""

REDIRECT_GAINS = f"""
SELECT v.lang, coalesce(rd_to_page_id, p.page_id) AS page_id,
    coalesce(rd_to_page_title, p.page_title) AS page_title,
    count(*) - count(rd_to_page_id) AS direct_n, count(rd_to_page_id) AS redirected_n,
    count(DISTINCT rd_from_page_id) AS n_redirects
FROM ({HUMAN_VIEWS}) v
JOIN ({FILTER_MAIN_NAMESPACE}) p ON p.lang = v.lang AND p.page_title = curr
LEFT JOIN ({DENORMALIZE_REDIRECTS}) r ON r.lang = v.lang AND rd_from_page_id = p.page_id
GROUP BY 1, 2, 3 HAVING redirected_n > 0
"""

VIEWS_BY_NAMESPACE = f"""
WITH split AS (
    SELECT lang, coalesce(page_namespace, 0) AS page_namespace,
        coalesce(substr(curr, length(prefix) + 2), curr) AS page_title
    FROM ({HUMAN_VIEWS}) LEFT JOIN namespace_prefixes ON starts_with(curr, prefix || ':')
    WHERE curr IS NOT NULL
)
SELECT lang, page_namespace, count(*) AS n_views, count(DISTINCT page_title) AS n_titles,
    count(page_id) AS n_known_views
FROM split LEFT JOIN page_raw USING (lang, page_namespace, page_title)
GROUP BY ALL
"""

MISSING_TITLES = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n_views DESC, page_title)::INT AS rank,
    page_title, n_views
FROM ({TITLE_VIEWS})
ANTI JOIN ({FILTER_MAIN_NAMESPACE}) USING (lang, page_title)
ANTI JOIN namespace_prefixes ON starts_with(page_title, prefix || ':')
WHERE page_title <> '' AND lang IN (SELECT lang FROM page_raw)
QUALIFY rank <= 100
"""

WANTED_PAGES = f"""
SELECT l.lang, pl_title AS title, count(DISTINCT pl_from) AS n_linking,
    coalesce(max(n_views), 0) AS n_views
FROM pagelinks_raw l
JOIN ({ARTICLES}) a ON a.lang = l.lang AND a.page_id = pl_from
ANTI JOIN ({FILTER_MAIN_NAMESPACE}) p ON p.lang = l.lang AND p.page_title = pl_title
LEFT JOIN ({TITLE_VIEWS}) v ON v.lang = l.lang AND v.page_title = pl_title
WHERE pl_namespace = 0
GROUP BY 1, 2
"""

TRAFFIC_SPIKES = f"""
WITH daily AS (
    SELECT lang, curr AS page_title, make_date(year, month, day) AS filed_date, count(*) AS n_views
    FROM ({HUMAN_VIEWS}) WHERE curr IS NOT NULL GROUP BY ALL
)
SELECT d.lang, d.page_title, d.filed_date, d.n_views,
    coalesce(sum(w.n_views), 0)::BIGINT AS week_views
FROM daily d
LEFT JOIN daily w ON w.lang = d.lang AND w.page_title = d.page_title
    AND w.filed_date BETWEEN d.filed_date - 7 AND d.filed_date - 1
WHERE d.n_views > 10
  AND d.filed_date - 7 >= (SELECT min(make_date(year, month, day)) FROM webrequest)
GROUP BY 1, 2, 3, 4 HAVING 7 * d.n_views >= 5 * week_views
"""

TOP_EXTERNAL_HOSTS = f"""
WITH hosts AS (
    SELECT lang, origin AS source,
        translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        count(*) AS n_requests, count(DISTINCT curr) AS n_titles
    FROM ({CLASSIFIED_VIEWS}) WHERE origin IN ('other-search', 'other-external') GROUP BY 1, 2, 3
)
SELECT lang, source,
    row_number() OVER (PARTITION BY lang, source ORDER BY n_requests DESC, host)::INT AS rank,
    host, n_requests, n_titles
FROM hosts QUALIFY rank <= 20
"""

MOBILE_DESKTOP_TRANSITIONS = f"""
SELECT lang, prev, curr, count(*) FILTER (host = lang || '.encyclopedia.example') AS n_desktop,
    count(*) - n_desktop AS n_mobile, n_mobile / count(*) AS mobile_share
FROM ({CLASSIFIED_VIEWS})
WHERE origin = 'page' AND curr IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 10
"""

CROSS_EDITION_REFERRALS = f"""
SELECT lang, split_part(host, '.', 1) AS from_lang, count(*) AS n_requests,
    count(DISTINCT curr) AS n_titles
FROM ({CLASSIFIED_VIEWS})
WHERE host IN (from_lang || '.encyclopedia.example', from_lang || '.m.encyclopedia.example')
  AND from_lang NOT IN ('', lang) AND path_title <> ''
GROUP BY ALL
"""

ARTICLE_TRAFFIC_PROFILE = f"""
WITH incoming AS (
    SELECT release_month, lang, curr AS title, sum(n) AS in_n,
        sum(n) FILTER (prev = 'other-empty') AS from_empty,
        sum(n) FILTER (prev = 'other-internal') AS from_internal,
        sum(n) FILTER (prev = 'other-external') AS from_external,
        sum(n) FILTER (prev = 'other-search') AS from_search,
        sum(n) FILTER (prev = 'other-other') AS from_other,
        sum(n) FILTER (prev NOT IN {SOURCE_LABELS}) AS from_pages
    FROM ({ARRIVALS}) GROUP BY ALL
), outgoing AS (
    SELECT release_month, lang, prev AS title, sum(n) AS out_n FROM ({ARRIVALS}) GROUP BY ALL
)
SELECT release_month, lang, title, coalesce(COLUMNS('_n$|^from_'), 0)::BIGINT,
    coalesce(outgoing.out_n, 0) / incoming.in_n AS onward_rate
FROM incoming FULL JOIN outgoing USING (release_month, lang, title)
WHERE incoming.in_n IS NOT NULL OR title NOT IN {SOURCE_LABELS}
"""

TRANSITION_PROBABILITIES = f"""
SELECT *, n / sum(n) OVER (PARTITION BY lang, prev) AS probability,
    row_number() OVER (PARTITION BY lang, prev ORDER BY n DESC, curr)::INT AS rank
FROM ({MOVE_FLOWS})
"""

TOP_REFERRERS = f"""
SELECT release_month, lang, curr, row_number() OVER (article ORDER BY n DESC, prev)::INT AS rank,
    prev, n, n / sum(n) OVER article AS share
FROM (SELECT release_month, lang, prev, curr, sum(n)::BIGINT AS n FROM ({ARRIVALS}) GROUP BY ALL)
WINDOW article AS (PARTITION BY release_month, lang, curr)
QUALIFY rank <= 5
"""

TRAFFIC_CONCENTRATION = """
WITH titles AS (
    SELECT release_month, lang, curr, sum(n) AS traffic
    FROM past_releases WHERE n > 0 AND curr IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, count(*) OVER whole AS n_titles, (sum(traffic) OVER whole)::BIGINT AS n_requests,
        row_number() OVER ordered AS place, sum(traffic) OVER ordered - traffic AS above
    FROM titles
    WINDOW whole AS (PARTITION BY release_month, lang),
        ordered AS (PARTITION BY release_month, lang ORDER BY traffic DESC, curr)
)
SELECT release_month, lang, n_titles, n_requests,
    count(*) FILTER (2 * above < n_requests) AS titles_for_half,
    sum(traffic * (n_titles + 1 - 2 * place)) / n_titles / n_requests AS gini
FROM placed
GROUP BY 1, 2, 3, 4
"""

RELEASE_DIFF = """
WITH steps AS (
    SELECT *, lag(release_month) OVER (PARTITION BY lang ORDER BY release_month) AS base_month
    FROM (SELECT DISTINCT release_month, lang FROM past_releases)
    QUALIFY base_month IS NOT NULL
), pairs AS (
    SELECT release_month AS month, lang, prev, curr, sum(n)::BIGINT AS n
    FROM past_releases WHERE n > 0 AND prev IS NOT NULL AND curr IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * FROM steps JOIN pairs USING (lang) WHERE month = base_month
), later AS (
    SELECT * FROM steps JOIN pairs USING (lang) WHERE month = release_month
)
SELECT release_month, lang, base_month, prev, curr, earlier.n AS n_before, later.n AS n_after,
    CASE
        WHEN n_before IS NULL THEN 'added'
        WHEN n_after IS NULL THEN 'removed'
        WHEN n_after > n_before THEN 'up'
        WHEN n_after < n_before THEN 'down'
        ELSE 'same'
    END AS change,
    n_after - n_before AS delta
FROM earlier FULL JOIN later USING (release_month, lang, base_month, prev, curr)
"""

RECIPROCAL_FLOWS = f"""
WITH flows AS ({MOVE_FLOWS})
SELECT a.lang, a.prev AS title_a, a.curr AS title_b, a.n AS n_ab, b.n AS n_ba,
    (a.n - b.n) / (a.n + b.n) AS balance
FROM flows a JOIN flows b ON b.lang = a.lang AND b.prev = a.curr AND b.curr = a.prev
WHERE a.prev < a.curr
"""

TWO_STEP_PATHS = f"""
WITH flows AS ({MOVE_FLOWS}),
inflows AS (SELECT lang, curr, sum(n) AS inflow FROM ({ARRIVALS}) GROUP BY ALL)
SELECT a.lang, a.prev AS first_title, a.curr AS middle_title, b.curr AS last_title,
    a.n::HUGEINT * b.n / inflow AS expected_n
FROM flows a
JOIN inflows i ON i.lang = a.lang AND i.curr = a.curr
JOIN flows b ON b.lang = a.lang AND b.prev = a.curr
WHERE a.prev <> b.curr AND a.n::HUGEINT * b.n > 10 * inflow
"""

RELATED_ARTICLES = f"""
WITH entries AS (SELECT *, count(*) OVER (PARTITION BY lang, curr) AS size FROM ({MOVE_FLOWS}))
SELECT a.lang, a.curr AS title_a, b.curr AS title_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM entries a JOIN entries b ON b.lang = a.lang AND b.prev = a.prev AND a.curr < b.curr
GROUP BY 1, 2, 3, a.size, b.size HAVING n_shared >= 3 AND jaccard >= 0.5
"""

LINK_USAGE = f"""
WITH clicks AS (SELECT lang, prev, curr, sum(n) AS n FROM ({ARRIVALS}) GROUP BY ALL),
links AS (SELECT * FROM ({ARTICLE_LINKS}) LEFT JOIN clicks USING (lang, prev, curr))
SELECT a.lang, page_id, page_title, count(to_id) AS n_links, count(n) AS n_used,
    coalesce(sum(n), 0)::BIGINT AS n_clicks, n_used / nullif(n_links, 0) AS used_share
FROM ({ARTICLES}) a LEFT JOIN links ON from_id = page_id
GROUP BY 1, 2, 3
"""

MISSING_LINK_CANDIDATES = f"""
WITH links AS ({ARTICLE_LINKS})
SELECT r.lang, r.prev, r.curr, sum(n)::BIGINT AS n, count(DISTINCT release_month) AS n_months,
    count(back.lang) > 0 AS has_reverse_link
FROM ({ARRIVALS}) r
JOIN ({ARTICLES}) a ON [a.lang, a.page_title] = [r.lang, r.prev]
JOIN ({ARTICLES}) b ON b.lang = r.lang AND b.page_title = r.curr
ANTI JOIN links ON links.from_id = a.page_id AND links.to_id = b.page_id
LEFT JOIN links back ON back.from_id = b.page_id AND back.to_id = a.page_id
WHERE type = 'other' AND 'Front_Page' NOT IN (r.prev, r.curr)
GROUP BY 1, 2, 3
"""

LINK_CHANGES = f"""
WITH last_seen AS (
    SELECT release_month, lang, prev, curr, bool_or(type = 'link') AS was_link, sum(n)::BIGINT AS n
    FROM ({MOVES}) GROUP BY 1, 2, 3, 4
    QUALIFY release_month = max(release_month) OVER (PARTITION BY lang, prev, curr)
)
SELECT s.lang, s.prev, s.curr, if(was_link, 'removed', 'added') AS change,
    release_month AS last_month, n
FROM last_seen s
JOIN ({ARTICLES}) a ON [a.lang, a.page_title] = [s.lang, s.prev]
JOIN ({ARTICLES}) b ON b.lang = s.lang AND b.page_title = s.curr
LEFT JOIN ({ARTICLE_LINKS}) ON from_id = a.page_id AND to_id = b.page_id
WHERE was_link = (from_id IS NULL)
"""

ORPHAN_ARTICLES = f"""
SELECT lang, page_id, page_title, coalesce(n_views, 0) AS n_views
FROM ({ARTICLES}) LEFT JOIN ({TITLE_VIEWS}) USING (lang, page_title)
WHERE page_id NOT IN (SELECT to_id FROM ({ARTICLE_LINKS}))
"""
