SELECT * FROM ({feed_to_raw})
