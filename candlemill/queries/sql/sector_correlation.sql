WITH moves AS ({sector_returns})
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_days,
       CASE WHEN count(DISTINCT a.mean_return) > 1 AND count(DISTINCT b.mean_return) > 1
            THEN corr(a.mean_return, b.mean_return) END AS correlation
FROM moves AS a JOIN moves AS b ON a.date = b.date AND a.sector < b.sector
GROUP BY 1, 2
HAVING count(*) >= 30
