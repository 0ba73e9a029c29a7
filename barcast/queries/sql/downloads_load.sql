SELECT ticker, bar_date, open_price, high_price, low_price, close_price, adj_close, volume, dividends, stock_splits,
       download_id
FROM {download_bars} WHERE NOT is_wide
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
