WITH bars AS (SELECT * FROM ({cleaned_updates}) WHERE volume >= 0 AND {is_usable} {best_version})
SELECT coalesce(sector_map.sector, 'Unknown') AS sector, date - days_in AS window_start,
       count(*) AS n_bars, sum(close * volume) AS turnover
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_in FROM bars)
LEFT JOIN sector_map USING (ticker)
GROUP BY 1, 2
