SELECT download_id, ticker, bar_date,
       open_price, high_price, low_price, close_price, adj_close, volume, dividends, stock_splits
FROM {download_bars} WHERE is_wide
QUALIFY line_no = max(line_no) OVER (PARTITION BY download_id, bar_date)
    AND coalesce(open_price, high_price, low_price, close_price, adj_close, volume, dividends, stock_splits) IS NOT NULL
