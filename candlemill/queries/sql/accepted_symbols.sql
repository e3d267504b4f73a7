SELECT symbol, replace(symbol, '.AX', '') AS ticker, coalesce(sector, 'Unknown') AS sector
FROM (SELECT symbol FROM symbol_universe EXCEPT SELECT symbol FROM fetch_errors)
LEFT JOIN sector_map ON sector_map.ticker = replace(symbol, '.AX', '')
