WITH bars AS ({usable_bars})
SELECT bars.ticker, bars.date, bars.close / w.close - 1 AS return_7d,
       bars.close / m.close - 1 AS return_30d, bars.close / y.close - 1 AS return_365d
FROM bars
ASOF LEFT JOIN bars AS w ON w.ticker = bars.ticker AND w.date <= bars.date - 7
ASOF LEFT JOIN bars AS m ON m.ticker = bars.ticker AND m.date <= bars.date - 30
ASOF LEFT JOIN bars AS y ON y.ticker = bars.ticker AND y.date <= bars.date - 365
