WITH delivered AS (SELECT symbol, count(*) AS n FROM ({feed_extract}) GROUP BY symbol),
outcomes AS (
    SELECT symbol, coalesce(n, 0) AS n_rows,
           CASE WHEN symbol IN (SELECT symbol FROM fetch_errors) THEN 'error'
                WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT symbol FROM symbol_universe) LEFT JOIN delivered USING (symbol)
)
SELECT *,
       count(*) FILTER (status = 'ok') OVER () AS n_succeeded,
       count(*) FILTER (status <> 'ok') OVER () AS n_failed
FROM outcomes
