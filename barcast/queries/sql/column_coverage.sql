-- A table has every column in every row, so nothing is unsupplied here.
SELECT ticker, column_name, count(*) AS n_bars, 0::BIGINT AS n_unsupplied, count(*) - count(value) AS n_null,
       min(bar_date) FILTER (value IS NOT NULL) AS first_date, max(bar_date) FILTER (value IS NOT NULL) AS last_date
FROM {price_series}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (open_price, high_price, low_price, dividends, stock_splits))
GROUP BY ticker, column_name
