SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (close IS NULL) AS n_null_close,
       count(*) FILTER (volume IS NULL) AS n_null_volume,
       count(*) FILTER (close <= 0.001 OR close >= 5000) AS n_bad_price,
       count(*) FILTER (volume < 0) AS n_negative_volume,
       count(*) FILTER (date < delivery_date) AS n_late,
       count(*) FILTER (date > delivery_date) AS n_future,
       100 * n_null_close <= n_rows AND 20 * n_null_volume <= n_rows
           AND n_bad_price + n_negative_volume + n_future = 0 AS passed
FROM ({cleaned_updates})
GROUP BY 1
