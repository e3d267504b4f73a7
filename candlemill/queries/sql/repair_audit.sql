SELECT ticker, date, close, high, low,
       CASE WHEN high < close THEN close ELSE high END AS repaired_high,
       CASE WHEN low > close THEN close ELSE low END AS repaired_low,
       coalesce(high < close - 0.01 OR low > close + 0.01, false) AS beyond_noise
FROM ({normalized_bars})
WHERE high < close OR low > close
