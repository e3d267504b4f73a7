SELECT ticker, date,
       CASE WHEN min(market) OVER recent < max(market) OVER recent
            THEN covar_samp(log_return, market) OVER recent / var_samp(market) OVER recent
       END AS beta,
       CASE WHEN min(market) OVER recent < max(market) OVER recent
             AND min(log_return) OVER recent < max(log_return) OVER recent
            THEN corr(log_return, market) OVER recent
       END AS correlation
FROM (SELECT *, avg(log_return) OVER (PARTITION BY date) AS market FROM ({daily_returns}))
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
