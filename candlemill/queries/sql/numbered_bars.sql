SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM ({usable_bars})
