WITH leaders AS (
    SELECT ticker FROM ({usable_bars})
    GROUP BY ticker
    ORDER BY coalesce(sum(close * volume) FILTER (volume > 0), 0) DESC, ticker
    LIMIT 50
),
moves AS (SELECT * FROM ({daily_returns}) SEMI JOIN leaders USING (ticker))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       covar_samp(a.log_return, b.log_return) AS covariance,
       CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves AS a JOIN moves AS b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY 1, 2
HAVING count(*) >= 30
