WITH stored AS ({dedup_keep_best}),
latest AS (
    SELECT * EXCLUDE (received_at, delivery_date)
    FROM ({cleaned_updates})
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT *, 'updated' AS action FROM latest SEMI JOIN stored USING (ticker, date)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN stored USING (ticker, date)
UNION ALL
SELECT *, NULL, 'kept' FROM stored ANTI JOIN latest USING (ticker, date)
