"""Brute-force DuckDB SQL reference implementations of the built-in queries, used in tests."""

_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_CONTENT = _LOWER_CASE.format("coalesce(text, '')")
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
WITH contents AS (SELECT doc_id, {_CONTENT} AS content FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id DESC) = 1 AS kept,
    sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_CONTENT}, {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ',
        word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes of_a ON of_a.doc_id = a.doc_id JOIN sizes of_b ON of_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, of_a.n, of_b.n
    HAVING 100 * count(*) >= 85 * (of_a.n + of_b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, dst FROM reach JOIN links ON reached = src
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

NEAR_DUPLICATE_VECTORS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS src, b.vec_id AS dst
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, dst FROM reach JOIN links ON reached = src
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""

DEDUPLICATED_LINES = f"""
WITH texts AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all({_LOWER_CASE.format("line")}, {_WORD_PATTERN})) AS words
    FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM texts)
), postings AS (
    SELECT place, len(words) AS n, unnest(words) AS word FROM lines
), removed AS (
    SELECT later.place
    FROM postings later JOIN postings earlier USING (word)
    WHERE earlier.place < later.place
        AND 5 * least(later.n, earlier.n) >= 4 * greatest(later.n, earlier.n)
    GROUP BY later.place, earlier.place, later.n, earlier.n
    HAVING 5 * count(*) >= 4 * (later.n + earlier.n - count(*))
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS text, count(*) AS n_kept
    FROM lines ANTI JOIN removed USING (place)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN parts IS NOT NULL THEN coalesce(text, '') END AS text,
    coalesce(len(parts), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_lines_removed
FROM texts LEFT JOIN kept USING (doc_id)
"""

REPEATED_SUBSTRINGS = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents
), placed AS (
    SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM placed
), judged AS (
    SELECT *, strlen(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
), covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS goes
    FROM judged
), marked AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
