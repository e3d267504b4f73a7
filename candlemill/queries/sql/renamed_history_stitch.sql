WITH relabelled AS (
    SELECT coalesce(current_ticker, ticker) AS code, coalesce(n_hops, 0) AS hops,
           ticker, date, close
    FROM ({usable_bars}) LEFT JOIN ({rename_chains}) ON ticker = old_ticker
),
chosen AS (
    SELECT * FROM relabelled
    QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY hops, ticker) = 1
)
SELECT code AS current_ticker, date, ticker AS source_ticker, close,
       ln(close / lag(close) OVER (PARTITION BY code ORDER BY date)) AS log_return
FROM chosen
