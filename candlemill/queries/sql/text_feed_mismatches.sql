WITH from_text AS (
    SELECT ticker, date, first(close ORDER BY volume DESC, close DESC) AS close
    FROM ({feed_text_ingest})
    GROUP BY ALL
),
from_download AS (
    SELECT replace(symbol, '.AX', '') AS ticker, CAST(date AS DATE) AS date,
           first(close ORDER BY volume DESC, close DESC) AS trusted_close
    FROM ({flat_feed})
    GROUP BY ALL
)
SELECT ticker, date, close,
       CASE WHEN NOT failed THEN trusted_close END AS trusted_close,
       CASE WHEN failed THEN 'failed_download'
            WHEN ticker NOT IN (SELECT ticker FROM from_download) THEN 'not_delivered'
            WHEN trusted_close IS NULL THEN 'missing_day'
            WHEN abs(close - trusted_close) > 0.01 THEN 'differs' END AS reason
FROM (
    SELECT *, ticker IN (SELECT replace(symbol, '.AX', '') FROM fetch_errors) AS failed
    FROM from_text LEFT JOIN from_download USING (ticker, date)
)
WHERE close IS NOT NULL AND ticker IS NOT NULL
  AND (failed OR coalesce(abs(close - trusted_close) > 0.01, true))
