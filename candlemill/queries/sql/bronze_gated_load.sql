WITH updates AS ({cleaned_updates}),
verdicts AS (
    SELECT delivery_date, count(*) AS n_rows,
           count(*) FILTER (close IS NULL) / count(*) AS null_close_rate,
           count(*) FILTER (volume IS NULL) / count(*) AS null_volume_rate,
           null_close_rate <= 0.01 AND null_volume_rate <= 0.05 AS published
    FROM updates
    GROUP BY delivery_date
),
versions AS (
    SELECT ticker, date, open, high, low, close, volume, sector,
           arg_max(delivery_date, update_id) AS supplier
    FROM updates JOIN verdicts USING (delivery_date)
    WHERE published
    GROUP BY ALL
),
bronze AS (SELECT * FROM versions {best_version})
SELECT *, (SELECT count(*) FROM bronze WHERE supplier = delivery_date) AS n_in_bronze
FROM verdicts
