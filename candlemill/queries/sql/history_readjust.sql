WITH bars AS ({usable_bars}),
standing AS (
    SELECT * FROM corporate_actions
    QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, ex_date, kind)
),
steps AS (
    SELECT standing.ticker, ex_date,
           CASE kind WHEN 'split' THEN 1 / amount
                     WHEN 'dividend' THEN 1 - amount / close END AS step
    FROM standing ASOF LEFT JOIN bars ON standing.ticker = bars.ticker AND ex_date > date
    WHERE amount > 0 AND ex_date IS NOT NULL
)
SELECT bars.ticker, date, close, coalesce(product(step), 1) AS factor,
       close * factor AS adjusted_close
FROM bars LEFT JOIN steps ON bars.ticker = steps.ticker AND ex_date > date AND step > 0
GROUP BY bars.ticker, date, close
