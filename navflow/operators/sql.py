"""DuckDB SQL that states each operator's result; the tests compare the queries with it.

The other packages build their SQL from these parts. Where pages are joined twice, one join uses a
combined key, or DuckDB would start by pairing all pages of an edition.
"""

from navflow.functions.urls import URL_PATTERN

SOURCE_LABELS = (
    "('other-empty', 'other-internal', 'other-external', 'other-search', 'other-other')"
)

HUMAN_VIEWS = """
SELECT *, normalized_host.project AS lang, pageview_info['page_title'] AS curr
FROM webrequest
WHERE webrequest_source = 'text' AND normalized_host.project_class = 'encyclopedia'
  AND normalized_host.project IS NOT NULL AND is_pageview AND agent_type = 'user'
"""

CLASSIFIED_VIEWS = f"""
SELECT *,
    regexp_extract(referer, '{URL_PATTERN}', 1) AS host,
    regexp_extract(regexp_extract(referer, '{URL_PATTERN}', 2), '(?s)/wiki/(.*)', 1) AS path_title,
    CASE
        WHEN NOT coalesce(regexp_matches(referer, '{URL_PATTERN}'), false) THEN 'other-empty'
        WHEN host IN (lang || '.encyclopedia.example', lang || '.m.encyclopedia.example')
            AND length(path_title) > 1 THEN 'page'
        WHEN referer_class = 'internal' THEN 'other-internal'
        WHEN referer_class = 'external' THEN 'other-external'
        WHEN referer_class = 'external (search engine)' THEN 'other-search'
        ELSE 'other-other'
    END AS origin,
    if(origin = 'page', path_title, origin) AS prev
FROM ({HUMAN_VIEWS})
"""

EXTRACT_PAGE_TITLE = (
    "SELECT request_id, pageview_info['page_title'] AS curr FROM webrequest"
)

FILTER_PAGEVIEWS = f"""
SELECT request_id, lang, year, month, day, referer, referer_class, curr FROM ({HUMAN_VIEWS})
"""

CLASSIFY_REFERER = f"""
SELECT request_id, lang, year, month, day, prev, curr FROM ({CLASSIFIED_VIEWS})
"""

COUNT_PAIRS = (
    f"SELECT lang, prev, curr, count(*) AS n FROM ({CLASSIFIED_VIEWS}) GROUP BY ALL"
)

FILTER_MAIN_NAMESPACE = "SELECT * FROM page_raw WHERE page_namespace = 0"

FILTER_NON_REDIRECTS = "SELECT * FROM page_raw WHERE NOT page_is_redirect"

ARTICLES = "SELECT * FROM page_raw WHERE page_namespace = 0 AND NOT page_is_redirect"

ADD_SENTINEL_PAGES = """
SELECT lang, page_id, page_namespace, page_is_redirect, page_title FROM page_raw
UNION ALL
SELECT lang, unnest([-1, -2, -3, -4, -5]), 0, false,
    unnest(['other-empty', 'other-internal', 'other-external', 'other-search', 'other-other'])
FROM (SELECT DISTINCT lang FROM page_raw)
"""

_WITH_BOTH_PAGES = """
SELECT e.lang,
    s.page_id AS {kind}_from_page_id, s.page_namespace AS {kind}_from_page_namespace,
    s.page_is_redirect AS {kind}_from_page_is_redirect, s.page_title AS {kind}_from_page_title,
    t.page_id AS {kind}_to_page_id, t.page_namespace AS {kind}_to_page_namespace,
    t.page_is_redirect AS {kind}_to_page_is_redirect, t.page_title AS {kind}_to_page_title
FROM {dump} e
JOIN page_raw s ON s.page_id || ' ' || s.lang = {kind}_from || ' ' || e.lang
JOIN page_raw t
    ON t.lang = e.lang AND t.page_namespace = {kind}_namespace AND t.page_title = {kind}_title
"""

DENORMALIZE_REDIRECTS = _WITH_BOTH_PAGES.format(kind="rd", dump="redirect_raw")

DENORMALIZE_PAGELINKS = _WITH_BOTH_PAGES.format(kind="pl", dump="pagelinks_raw")

DISTINCT_LINKS = f"""
SELECT DISTINCT lang, pl_from_page_id, pl_to_page_id FROM ({DENORMALIZE_PAGELINKS})
"""

RESOLVE_LINK_REDIRECTS = f"""
SELECT DISTINCT l.lang, pl_from_page_id, coalesce(rd_to_page_id, l.pl_to_page_id) AS pl_to_page_id
FROM ({DENORMALIZE_PAGELINKS}) l
LEFT JOIN ({DENORMALIZE_REDIRECTS}) r ON r.lang = l.lang AND rd_from_page_id = l.pl_to_page_id
"""

ARTICLE_LINKS = f"""
SELECT l.lang, a.page_id AS from_id, b.page_id AS to_id, a.page_title AS prev, b.page_title AS curr
FROM ({RESOLVE_LINK_REDIRECTS}) l
JOIN ({ARTICLES}) a ON a.page_id = pl_from_page_id
JOIN ({ARTICLES}) b ON b.page_id = pl_to_page_id
WHERE pl_from_page_id <> pl_to_page_id
"""

TITLES_TO_IDS = f"""
WITH known AS (SELECT * FROM ({ADD_SENTINEL_PAGES}) WHERE page_namespace = 0)
SELECT p.lang, a.page_id AS prev_id, b.page_id AS curr_id, n
FROM ({COUNT_PAIRS}) p
JOIN known a ON [a.lang, a.page_title] = [p.lang, prev]
JOIN known b ON b.lang = p.lang AND b.page_title = curr
"""

RESOLVE_CURR_REDIRECTS = f"""
SELECT p.lang, prev_id, coalesce(rd_to_page_id, p.curr_id) AS curr_id,
    sum(n)::BIGINT AS n, count(*) AS n_merged
FROM ({TITLES_TO_IDS}) p
LEFT JOIN ({DENORMALIZE_REDIRECTS}) r ON r.lang = p.lang AND rd_from_page_id = p.curr_id
GROUP BY 1, 2, 3
"""

MERGE_PAIRS = f"SELECT lang, prev_id, curr_id, n FROM ({RESOLVE_CURR_REDIRECTS})"

APPLY_MIN_COUNT = f"SELECT * FROM ({MERGE_PAIRS}) WHERE n > 10"

ANNOTATE_LINK_TYPE = f"""
SELECT p.*, if(prev_id < 0, 'external', if(l.lang IS NULL, 'other', 'link')) AS type
FROM ({APPLY_MIN_COUNT}) p
LEFT JOIN ({RESOLVE_LINK_REDIRECTS}) l
    ON l.lang = p.lang AND pl_from_page_id = prev_id AND pl_to_page_id = curr_id
"""

DROP_SELF_LOOPS = f"SELECT * FROM ({ANNOTATE_LINK_TYPE}) WHERE prev_id <> curr_id"

IDS_TO_TITLES = f"""
WITH known AS (
    SELECT * FROM ({ADD_SENTINEL_PAGES}) WHERE page_namespace = 0 AND NOT page_is_redirect
)
SELECT p.lang, a.page_title AS prev, b.page_title AS curr, type, n
FROM ({DROP_SELF_LOOPS}) p
JOIN known a ON a.lang = p.lang AND a.page_id = prev_id
JOIN known b ON b.lang = p.lang AND b.page_id = curr_id
"""

# Each main-namespace title or source label, with its own page and the page after one redirect.
TITLE_LANDINGS = f"""
SELECT p.lang, page_title AS title, page_id AS own_id, page_is_redirect AS is_flagged,
    coalesce(rd_to_page_id, page_id) AS landing_id,
    coalesce(rd_to_page_title, page_title) AS landing_title,
    coalesce(rd_to_page_namespace = 0 AND NOT rd_to_page_is_redirect, NOT page_is_redirect)
        AS lands_on_article
FROM ({ADD_SENTINEL_PAGES}) p
LEFT JOIN ({DENORMALIZE_REDIRECTS}) r ON r.lang = p.lang AND rd_from_page_id = page_id
WHERE page_namespace = 0
"""

ARRIVALS = "SELECT * FROM past_releases WHERE n > 0 AND prev <> curr"

MOVES = f"SELECT * FROM ({ARRIVALS}) WHERE type IN ('link', 'other')"

MOVE_FLOWS = f"SELECT lang, prev, curr, sum(n)::BIGINT AS n FROM ({MOVES}) GROUP BY ALL"
