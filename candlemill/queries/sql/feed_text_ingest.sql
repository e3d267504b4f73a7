WITH fields AS (
    SELECT file_name, line_no, [trim(part, ' ') FOR part IN string_split(line_text, ',')] AS f
    FROM feed_lines
    WHERE trim(line_text, ' ') <> '' AND line_text <> 'symbol,date,open,high,low,close,volume'
),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN f[1] = '' THEN 'symbol'
        WHEN NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             OR coalesce(year(try_cast(f[2] AS DATE)), 0) < 1 THEN 'date'
        WHEN NOT list_bool_and(
            [p = '' OR regexp_full_match(p, '-?[0-9]+([.][0-9]+)?') FOR p IN f[3:6]])
             THEN 'price'
        WHEN f[7] <> '' AND NOT regexp_full_match(f[7], '-?[0-9]{1,18}') THEN 'volume'
    END AS reject_reason
    FROM fields
)
SELECT file_name, line_no, replace(f[1], '.AX', '') AS ticker, try_cast(f[2] AS DATE) AS date,
       try_cast(f[3] AS DOUBLE) AS open, try_cast(f[4] AS DOUBLE) AS high,
       try_cast(f[5] AS DOUBLE) AS low, try_cast(f[6] AS DOUBLE) AS close,
       try_cast(f[7] AS BIGINT) AS volume, reject_reason
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
