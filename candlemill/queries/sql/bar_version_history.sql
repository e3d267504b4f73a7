WITH starts AS (
    SELECT *
    FROM ({cleaned_updates})
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    WINDOW arrivals AS (PARTITION BY ticker, date ORDER BY received_at, update_id)
    QUALIFY row_number() OVER arrivals = 1
         OR close IS DISTINCT FROM lag(close) OVER arrivals
         OR volume IS DISTINCT FROM lag(volume) OVER arrivals
)
SELECT ticker, date, row_number() OVER versions AS version, update_id, close, volume,
       received_at AS known_from, lead(received_at) OVER versions AS known_to
FROM starts
WINDOW versions AS (PARTITION BY ticker, date ORDER BY received_at, update_id)
