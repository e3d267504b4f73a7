WITH bars AS (
    SELECT ticker, date, row_number() OVER days AS bar, ln(close / lag(close) OVER days) AS move
    FROM ({usable_bars})
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
),
abnormal AS (SELECT *, move - avg(move) OVER (PARTITION BY date) AS abnormal FROM bars),
events AS (
    SELECT ticker, kind, min(bar) FILTER (date >= ex_date) AS event_bar
    FROM corporate_actions JOIN bars USING (ticker)
    GROUP BY ticker, ex_date, kind
    HAVING event_bar > 1
)
SELECT kind, CAST(bar - event_bar AS INTEGER) AS bar_offset, count(*) AS n_events,
       avg(abnormal) AS mean_abnormal, stddev_samp(abnormal) AS stddev_abnormal,
       sum(mean_abnormal) OVER (PARTITION BY kind ORDER BY bar_offset) AS cumulative_abnormal
FROM events JOIN abnormal USING (ticker)
WHERE abs(bar - event_bar) <= 10 AND move IS NOT NULL
GROUP BY kind, bar_offset
