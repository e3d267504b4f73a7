SELECT ticker, date, move / sqrt(sum(move * move) OVER (PARTITION BY ticker)) AS value
FROM (SELECT ticker, date, greatest(-0.2, least(0.2, log_return)) AS move FROM ({daily_returns}))
QUALIFY count(*) OVER (PARTITION BY ticker) >= 200 AND bool_or(move <> 0) OVER (PARTITION BY ticker)
