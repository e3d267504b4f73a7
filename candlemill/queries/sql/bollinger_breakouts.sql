SELECT ticker, date, side, close, if(side = 'above', bb_upper, bb_lower) AS band
FROM (
    SELECT *, CASE WHEN coalesce(bb_width, 0) = 0 THEN 'inside' WHEN close > bb_upper THEN 'above'
                   WHEN close < bb_lower THEN 'below' ELSE 'inside' END AS side
    FROM ({usable_silver})
)
QUALIFY side <> 'inside' AND side <> lag(side, 1, 'inside') OVER (PARTITION BY ticker ORDER BY date)
