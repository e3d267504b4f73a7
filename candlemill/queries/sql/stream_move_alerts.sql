SELECT ticker, date, update_id, received_at, close / open AS ratio
FROM ({cleaned_updates})
WHERE ticker IS NOT NULL AND date = delivery_date
  AND open > 0.001 AND open < 5000 AND close > 0.001 AND close < 5000
  AND (close / open > 1.03 OR close / open < 0.97)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at, update_id) = 1
