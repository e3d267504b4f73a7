SELECT date, close, sma_20, sma_50, rsi_14, bb_upper, bb_lower, volatility_30d, log_return
FROM ({silver_rows})
WHERE ticker = 'ZEVQOR'
ORDER BY date DESC NULLS LAST
LIMIT 5
