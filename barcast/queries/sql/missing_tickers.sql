SELECT ticker,
       count(*) FILTER (bar_date >= DATE '2018-01-01' AND bar_date < DATE '2025-10-31') = 0 AS lacks_history,
       count(*) FILTER (bar_date >= DATE '2025-11-14' - 120 AND bar_date < DATE '2025-11-14') = 0 AS lacks_snapshot,
       max(bar_date) AS last_bar_date
FROM {ticker_universe} LEFT JOIN {price_series} USING (ticker)
GROUP BY ticker HAVING lacks_history OR lacks_snapshot
