SELECT *
FROM ({cleaned_bars})
{best_version}
