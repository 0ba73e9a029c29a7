SELECT ticker, n_deliveries, count(bar_date) AS n_bars, n_dates - count(bar_date) AS n_dropped,
       min(bar_date) AS first_date, max(bar_date) AS last_date, min(adj_close) AS min_price, max(adj_close) AS max_price
FROM (
    SELECT ticker, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT bar_date) AS n_dates
    FROM daily_bars GROUP BY ticker
) LEFT JOIN {price_series} USING (ticker)
GROUP BY ticker, n_deliveries, n_dates
