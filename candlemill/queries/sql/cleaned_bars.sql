SELECT * REPLACE (
    CASE WHEN high < close THEN close ELSE high END AS high,
    CASE WHEN low > close THEN close ELSE low END AS low
)
FROM ({normalized_bars})
