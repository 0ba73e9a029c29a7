SELECT ticker, bar_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       adj_close, volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits,
       fetched_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
    AND isfinite(adj_close)
