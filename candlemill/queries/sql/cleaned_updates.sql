SELECT DISTINCT
       nullif(trim(ticker, ' '), '') AS ticker, CAST(date AS DATE) AS date, open,
       CASE WHEN high < close THEN close ELSE high END AS high,
       CASE WHEN low > close THEN close ELSE low END AS low,
       close, volume, trim(sector, ' ') AS sector,
       update_id, received_at, CAST(received_at AS DATE) AS delivery_date
FROM bar_updates
