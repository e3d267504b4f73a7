WITH bars AS ({dedup_keep_best})
{indicators_of_bars}
