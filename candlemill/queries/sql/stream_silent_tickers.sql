WITH pauses AS (
    SELECT ticker, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY ticker ORDER BY received_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM bar_updates)))
               - epoch_us(received_at) AS micros
    FROM (SELECT DISTINCT ticker, received_at FROM ({cleaned_updates}) WHERE ticker IS NOT NULL)
)
SELECT ticker, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM pauses
WHERE micros / 1000000 > 168 * 3600
