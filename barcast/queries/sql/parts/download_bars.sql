-- One row per line and ticker of the sound downloads, put together from single cells.
WITH cell_rows AS (
    SELECT download_id, fetched_at, is_wide, fields, line_no, try_cast(cells[1] AS DATE) AS bar_date, fields[i] AS field,
           regexp_replace(CASE WHEN is_wide THEN nullif(second_line[i], '') ELSE symbols END, '\.SA$', '') AS ticker,
           try_cast(cells[i] AS DOUBLE) AS number
    FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM {download_lines})
    SEMI JOIN (SELECT download_id FROM {downloads_validate} WHERE status = 'ok') USING (download_id)
    WHERE i > 1 AND ticker IS NOT NULL
    QUALIFY i = min(i) OVER (PARTITION BY download_id, line_no, ticker, field)
)
SELECT download_id, fetched_at, is_wide, fields, line_no, ticker, bar_date,
       max(number) FILTER (field = 'Open') AS open_price, max(number) FILTER (field = 'High') AS high_price,
       max(number) FILTER (field = 'Low') AS low_price, max(number) FILTER (field = 'Close') AS close_price,
       max(number) FILTER (field = 'Adj Close') AS adj_close,
       try_cast(trunc(max(number) FILTER (field = 'Volume')) AS BIGINT) AS volume,
       max(number) FILTER (field = 'Dividends') AS dividends,
       max(number) FILTER (field = 'Stock Splits') AS stock_splits
FROM cell_rows GROUP BY ALL
