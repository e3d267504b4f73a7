WITH landed AS (
    SELECT nullif(trim(ticker, ' '), '') AS ticker, CAST(date AS DATE) AS date, volume
    FROM ({feed_to_raw})
),
folder AS (
    SELECT *, true AS refreshed FROM landed
    UNION ALL
    SELECT earlier.ticker, earlier.date, earlier.volume, false
    FROM ({normalized_bars}) AS earlier
    ANTI JOIN landed ON earlier.ticker IS NOT DISTINCT FROM landed.ticker
)
SELECT ticker, refreshed, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM folder
GROUP BY ALL
