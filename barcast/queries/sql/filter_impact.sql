SELECT ticker, count(*) AS n_rows, count(*) FILTER (adj_close < 25) AS n_price_removed,
       count(*) FILTER (adj_close >= 25 AND NOT kept) AS n_date_removed, count(*) FILTER (kept) AS n_kept,
       100 * n_price_removed / n_rows AS price_pct,
       100 * n_date_removed / nullif(n_rows - n_price_removed, 0) AS date_pct,
       100 * (n_rows - n_kept) / n_rows AS total_pct,
       min(bar_date) FILTER (kept) AS first_date, max(bar_date) FILTER (kept) AS last_date,
       min(adj_close) FILTER (kept) AS min_price, max(adj_close) FILTER (kept) AS max_price
FROM (SELECT *, adj_close >= 25 AND bar_date >= DATE '2020-01-01' AS kept FROM {features_train}) GROUP BY ticker
