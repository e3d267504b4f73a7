WITH RECURSIVE links AS (
    SELECT old_ticker, first(new_ticker ORDER BY effective_date DESC, new_ticker DESC) AS new_ticker
    FROM ticker_renames
    GROUP BY old_ticker
),
walks(origin, tip, visited) AS (
    SELECT old_ticker, new_ticker, [old_ticker] FROM links
    UNION ALL
    SELECT origin, new_ticker, list_append(visited, tip)
    FROM walks JOIN links ON tip = old_ticker
    WHERE NOT list_contains(visited, tip)
),
ends AS (SELECT * FROM walks WHERE tip NOT IN (SELECT old_ticker FROM links))
SELECT old_ticker, tip AS current_ticker, CAST(len(visited) AS INT) AS n_hops, tip IS NULL AS cyclic
FROM links LEFT JOIN ends ON origin = old_ticker
