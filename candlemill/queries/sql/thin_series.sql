SELECT ticker, count(*) AS n_rows, count(DISTINCT date) AS n_days,
       min(date) AS first_date, max(date) AS last_date
FROM ({normalized_bars})
GROUP BY ticker
HAVING count(*) < 200
