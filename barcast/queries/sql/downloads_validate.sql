WITH bad AS (
    SELECT download_id, count(*) AS n_bad FROM {download_lines}
    WHERE len(cells) <> len(fields) OR NOT regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
       OR try_cast(cells[1] AS DATE) IS NULL
       OR len(list_filter(cells[2:], lambda c: NOT regexp_full_match(c, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'))) > 0
    GROUP BY download_id
), checked AS (
    SELECT download_id, is_wide, list_has_all(fields, ['Open', 'High', 'Low', 'Close']) AS has_ohlc,
           coalesce(array_to_string(
               list_filter(['Close', 'Volume', 'Adj Close'], lambda f: NOT list_contains(fields, f)), ','
           ), '') AS missing_fields,
           len(data_lines) AS n_lines, coalesce(n_bad, 0) AS n_bad_lines
    FROM {split_downloads} LEFT JOIN bad USING (download_id)
)
SELECT download_id,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN missing_fields <> '' THEN 'missing_fields'
            WHEN n_bad_lines > 0 THEN 'bad_values' ELSE 'ok' END AS status,
       * EXCLUDE (download_id)
FROM checked
