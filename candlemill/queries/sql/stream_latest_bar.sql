SELECT ticker, date, close, volume, update_id, received_at
FROM ({cleaned_updates})
WHERE ticker IS NOT NULL AND date <= delivery_date AND close > 0.001 AND close < 5000
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY date DESC, volume DESC NULLS LAST, update_id DESC
) = 1
