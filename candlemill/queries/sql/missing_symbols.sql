SELECT symbol, status FROM ({ingest_tally}) WHERE status <> 'ok'
