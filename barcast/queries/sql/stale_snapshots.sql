SELECT as_of, ticker, built_at, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT bar_date) AS n_days,
       min(bar_date) AS first_bar_date, max(fetched_at) AS last_fetched_at
FROM daily_bars JOIN {ticker_universe} USING (ticker)
JOIN {accepted_days} ON bar_date >= as_of - 120 AND bar_date < as_of AND fetched_at > built_at
GROUP BY ALL
