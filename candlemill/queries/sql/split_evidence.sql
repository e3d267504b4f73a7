WITH bars AS ({usable_bars}),
splits AS (
    SELECT * FROM corporate_actions
    WHERE kind = 'split' AND ex_date IS NOT NULL
    QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, ex_date) AND amount > 0
)
SELECT splits.ticker, ex_date, amount AS announced_ratio,
       before.close / after.close AS observed_ratio,
       abs(ln(observed_ratio / product(amount) OVER (PARTITION BY splits.ticker, after.date)))
           < abs(ln(observed_ratio)) AS shows_in_prices
FROM splits
ASOF LEFT JOIN bars AS before ON before.ticker = splits.ticker AND before.date < ex_date
ASOF LEFT JOIN bars AS after ON after.ticker = splits.ticker AND after.date >= ex_date
