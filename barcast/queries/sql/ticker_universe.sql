SELECT ticker, ticker || '.SA' AS symbol, count(DISTINCT list_id) AS n_lists
FROM (
    SELECT list_id, regexp_replace(entry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS ticker
    FROM (SELECT list_id, unnest(string_split(tickers, ',')) AS entry FROM ticker_lists)
)
WHERE ticker <> '' GROUP BY ticker
