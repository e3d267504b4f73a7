SELECT ticker, count(*) AS n_rows,
       count(*) FILTER (close IS NULL) / count(*) AS null_close_rate,
       count(*) FILTER (volume IS NULL) / count(*) AS null_volume_rate,
       count(*) FILTER (close <= 0.001 OR close >= 5000) AS n_bad_price,
       count(*) FILTER (high < low) AS n_high_below_low,
       count(*) FILTER (high < close - 0.01) AS n_high_below_close,
       count(*) FILTER (date < DATE '2020-01-01') AS n_too_early,
       count(*) FILTER (date > DATE '2024-12-31') AS n_future,
       count(*) FILTER (volume < 0) AS n_negative_volume,
       n_rows >= 200 AND null_close_rate <= 0.01 AND null_volume_rate <= 0.05
           AND n_bad_price + n_high_below_low + n_high_below_close
               + n_too_early + n_future + n_negative_volume = 0 AS passed
FROM ({normalized_bars})
GROUP BY ticker
