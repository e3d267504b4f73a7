SELECT *, concat_ws(',',
    CASE WHEN ticker IS NULL THEN 'null_ticker' END,
    CASE WHEN date IS NULL THEN 'null_date' END,
    CASE WHEN close IS NULL THEN 'null_close' END,
    CASE WHEN close <= 0.001 OR close >= 5000 THEN 'price_range' END,
    CASE WHEN high < low THEN 'high_gte_low' END,
    CASE WHEN date < DATE '2020-01-01' THEN 'date_range' END,
    CASE WHEN date > DATE '2024-12-31' THEN 'no_future_dates' END,
    CASE WHEN volume < 0 THEN 'volume_positive' END
) AS reasons
FROM ({cleaned_bars})
WHERE reasons <> ''
