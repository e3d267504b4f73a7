SELECT * FROM ({flat_feed}) WHERE date >= TIMESTAMP '2022-01-01' AND date < TIMESTAMP '2024-12-31'
