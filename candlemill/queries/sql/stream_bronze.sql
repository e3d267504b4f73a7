SELECT ticker, date, open, high, low, close, volume, sector
FROM ({cleaned_updates})
{best_version}
