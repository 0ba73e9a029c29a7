SELECT ticker, bar_date, adj_close, lead(adj_close) OVER w AS target, lead(bar_date) OVER w AS target_date,
       lead(adj_close, 5) OVER w AS target_5
FROM {price_series} WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
