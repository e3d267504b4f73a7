WITH before AS (SELECT * FROM ({dedup_keep_best}) WHERE ticker IS NOT NULL AND date IS NOT NULL),
after AS (SELECT * FROM ({downloaded_bars}) WHERE ticker IS NOT NULL AND date IS NOT NULL),
changes AS (
    SELECT ticker, date, CASE
        WHEN before.date IS NULL THEN 'added'
        WHEN after.date IS NULL THEN 'removed'
        WHEN (before.close IS NULL) <> (after.close IS NULL)
             OR abs(after.close - before.close) > 0.0001 * abs(before.close) THEN 'restated'
        ELSE 'same' END AS change
    FROM before FULL JOIN after USING (ticker, date)
)
SELECT ticker, count(*) FILTER (change = 'added') AS n_added,
       count(*) FILTER (change = 'removed') AS n_removed,
       count(*) FILTER (change = 'restated') AS n_restated,
       count(*) FILTER (change = 'same') AS n_same,
       min(date) FILTER (change = 'restated') AS first_restated,
       max(date) FILTER (change = 'restated') AS last_restated
FROM changes
WHERE ticker IN (SELECT ticker FROM after)
GROUP BY ticker
