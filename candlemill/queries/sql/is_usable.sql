ticker IS NOT NULL AND year(date) BETWEEN 2020 AND 2024 AND close > 0.001 AND close < 5000
