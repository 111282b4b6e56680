"""DuckDB reference queries that give the tests the expected output of each source and sink."""

from navflow.operators.sql import RESOLVE_LINK_REDIRECTS

SCAN_REQUESTS = """
SELECT request_id, webrequest_source, year, month, day, hour, referer,
    normalized_host.project AS project, pageview_info['page_title'] AS page_title
FROM webrequest
WHERE make_date(year, month, day) BETWEEN '2016-12-31' AND '2017-01-01'
"""

SCAN_REQUEST_HOUR = """
SELECT request_id, ts, webrequest_source, agent_type, is_pageview, uri_path, referer
FROM webrequest
WHERE (year, month, day, hour) = (2017, 2, 1, 1)
"""

SAVE_RELATION = RESOLVE_LINK_REDIRECTS

WRITE_TSV_TABLE = r"""
SELECT release_month, lang,
    concat_ws(chr(9), coalesce(prev, '\N'), coalesce(curr, '\N'), coalesce(type, '\N'),
        coalesce(n::VARCHAR, '\N')) AS line
FROM past_releases
WHERE len(string_split(line, chr(9))) = 4 AND NOT regexp_matches(line, '[\r\n]')
"""

LOAD_RELEASE_FILES = r"""
WITH checked AS (
    SELECT *,
        CASE
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN line = concat_ws(chr(9), 'prev', 'curr', 'type', 'n') THEN 'header'
            WHEN NOT regexp_full_match(fields[4], '[0-9]{1,18}') THEN 'bad_count'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', fields, NULL) AS kept
    FROM (
        SELECT *, [nullif(nullif(f, ''), '\N') FOR f IN string_split(line, chr(9))] AS fields
        FROM release_lines
    )
)
SELECT table_name, file_name, line_no, status,
    kept[1] AS prev, kept[2] AS curr, kept[3] AS type, kept[4]::BIGINT AS n
FROM checked
"""

EXPORT_RELEASE = r"""
SELECT table_name,
    array_to_string([if(f = '\N', '', f) FOR f IN string_split(line, chr(9))], chr(9)) AS line
FROM release_lines
"""
