WITH known AS (
    SELECT * EXCLUDE (delivery_date)
    FROM ({cleaned_updates})
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND received_at < TIMESTAMP '2024-12-01'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT * FROM known
UNION ALL BY NAME
SELECT * FROM ({dedup_keep_best}) ANTI JOIN known USING (ticker, date)
