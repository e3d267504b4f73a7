WITH bars AS (SELECT ticker, date, close FROM ({bronze_upsert}))
{indicators_of_bars}
