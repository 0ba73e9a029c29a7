WITH series AS (
    SELECT download_id AS series_id, bar_date AS seq, * FROM {download_bars} WHERE NOT is_wide
    QUALIFY line_no = max(line_no) OVER (PARTITION BY download_id, bar_date) AND adj_close IS NOT NULL
)
SELECT download_id, ticker, bar_date,
       f.* EXCLUDE (series_id, seq, open_price, high_price, low_price, close_price, volume, dividends, stock_splits)
           REPLACE (CASE WHEN list_has_all(fields, ['Open', 'High', 'Low']) THEN stoch_k END AS stoch_k,
                    CASE WHEN list_contains(fields, 'Open') THEN gap ELSE 0 END AS gap)
FROM {filled_values} f JOIN series USING (series_id, seq)
