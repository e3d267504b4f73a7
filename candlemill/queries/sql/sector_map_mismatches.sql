WITH latest AS (
    SELECT ticker, last(sector ORDER BY date) AS sector FROM ({usable_bars}) GROUP BY ticker
)
SELECT coalesce(latest.ticker, sector_map.ticker) AS ticker,
       CASE WHEN sector_map.ticker IS NULL THEN 'unmapped'
            WHEN latest.ticker IS NULL THEN 'no_bars'
            WHEN latest.sector IS DISTINCT FROM sector_map.sector THEN 'differs' END AS problem,
       latest.sector AS bar_sector, sector_map.sector AS map_sector
FROM latest FULL JOIN sector_map ON latest.ticker = sector_map.ticker
WHERE problem IS NOT NULL
