WITH bars AS ({normalized_bars})
SELECT 'null_ticker' AS rule, * FROM bars WHERE ticker IS NULL
UNION ALL SELECT 'null_date', * FROM bars WHERE date IS NULL
UNION ALL SELECT 'null_close', * FROM bars WHERE close IS NULL
UNION ALL SELECT 'null_volume', * FROM bars WHERE volume IS NULL
UNION ALL SELECT 'price_range', * FROM bars WHERE close <= 0.001 OR close >= 5000
UNION ALL SELECT 'high_gte_low', * FROM bars WHERE high < low
UNION ALL SELECT 'high_gte_close', * FROM bars WHERE high < close - 0.01
UNION ALL SELECT 'date_range', * FROM bars WHERE date < DATE '2020-01-01'
UNION ALL SELECT 'no_future_dates', * FROM bars WHERE date > DATE '2024-12-31'
UNION ALL SELECT 'volume_positive', * FROM bars WHERE volume < 0
