WITH entries AS ({unit_returns})
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sum(a.value * b.value) AS similarity
FROM entries AS a JOIN entries AS b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY 1, 2
HAVING similarity >= 0.8
