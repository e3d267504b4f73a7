QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, sector DESC NULLS LAST
) = 1
