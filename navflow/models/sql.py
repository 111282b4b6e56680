"""Reference DuckDB SQL that tests compare with the deterministic next-article model."""

from navflow.operators.sql import MOVES

NEXT_ARTICLE_MODEL = f"""
WITH split AS (
    SELECT *, release_month = max(release_month) OVER (PARTITION BY lang) AS is_test FROM ({MOVES})
), trained AS (
    SELECT lang, prev, curr, sum(n) AS c FROM split WHERE NOT is_test GROUP BY ALL
), leaving AS (
    SELECT lang, prev, sum(c) AS n_out, first(curr ORDER BY c DESC, curr) AS predicted
    FROM trained GROUP BY ALL
), arriving AS (
    SELECT lang, curr, sum(c) AS n_in FROM trained GROUP BY ALL
), editions AS (
    SELECT lang, sum(c) + count(DISTINCT curr) AS size FROM trained GROUP BY ALL
), scored AS (
    SELECT *, (coalesce(n_in, 0) + 1) / (coalesce(size, 0) + 1) AS base,
        if(n_out IS NULL, base, 0.9::DOUBLE * coalesce(c, 0) / n_out + 0.1 * base) AS chance
    FROM split
    LEFT JOIN trained USING (lang, prev, curr)
    LEFT JOIN leaving USING (lang, prev)
    LEFT JOIN arriving USING (lang, curr)
    LEFT JOIN editions USING (lang)
    WHERE is_test
)
SELECT lang, prev, sum(n)::BIGINT AS n_test, predicted,
    sum(if(curr = predicted, n, 0))::BIGINT AS n_hits, -sum(n * ln(chance)) / sum(n) AS log_loss
FROM scored
GROUP BY lang, prev, predicted
"""
