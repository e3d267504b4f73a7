WITH bars AS ({usable_bars}),
lives AS (SELECT min(date) AS listed, max(date) AS delisted FROM bars GROUP BY ticker),
counts AS (
    SELECT trade_date,
           (SELECT count(*) FROM lives WHERE trade_date BETWEEN listed AND delisted) AS n_expected,
           (SELECT count(*) FROM bars WHERE date = trade_date) AS n_present
    FROM trading_days
)
SELECT *, n_present / nullif(n_expected, 0) AS coverage FROM counts
