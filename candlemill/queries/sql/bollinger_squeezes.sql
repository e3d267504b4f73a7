SELECT ticker, date, bb_width,
       min(bb_width) OVER (widths ROWS BETWEEN 125 PRECEDING AND 1 PRECEDING) AS previous_min,
       ln(lead(close, 20) OVER widths / close) AS next_return
FROM ({usable_silver})
WHERE bb_width IS NOT NULL
WINDOW widths AS (PARTITION BY ticker ORDER BY date)
QUALIFY row_number() OVER widths > 125 AND bb_width < previous_min
