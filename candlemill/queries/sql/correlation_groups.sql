WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT ticker, coalesce(sector, 'Unknown') AS sector
    FROM ({unit_returns}) LEFT JOIN sector_map USING (ticker)
),
links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM ({comoving_pairs})
    JOIN members AS a ON a.ticker = ticker_a
    JOIN members AS b ON b.ticker = ticker_b AND b.sector = a.sector
),
reachable(ticker, reached) AS (
    SELECT ticker, ticker FROM members
    UNION
    SELECT ticker, other FROM reachable JOIN links ON one = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
