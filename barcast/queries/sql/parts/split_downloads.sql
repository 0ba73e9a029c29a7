SELECT download_id, symbols, fetched_at, coalesce(string_split(lines[1], ','), []) AS fields,
       string_split(lines[2], ',') AS second_line, coalesce(second_line[1] = 'Ticker', false) AS is_wide,
       lines[CASE WHEN is_wide THEN 3 ELSE 2 END:] AS data_lines
FROM (
    SELECT *, list_filter(string_split_regex(coalesce(csv_text, ''), '\r?\n'), lambda line: line <> '') AS lines
    FROM bar_downloads
)
