SELECT symbol, status, count(failed_at) AS n_errors,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
       first(message ORDER BY failed_at DESC, message DESC NULLS LAST) AS last_message
FROM ({ingest_tally}) LEFT JOIN (SELECT DISTINCT * FROM fetch_errors) USING (symbol)
WHERE status <> 'ok'
GROUP BY ALL
