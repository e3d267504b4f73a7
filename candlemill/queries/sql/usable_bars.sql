SELECT * FROM ({dedup_keep_best}) WHERE {is_usable}
