SELECT as_of, u.ticker, CASE WHEN count(bar_date) = 0 THEN 'no_data' ELSE 'ok' END AS outcome,
       count(bar_date) AS n_rows, max(bar_date) AS last_bar_date,
       CASE WHEN count(bar_date) > 0 THEN strftime(as_of, '%Y/%m/%d/') || u.ticker || '.parquet' END AS snapshot_path
FROM (SELECT ticker, unnest((SELECT list(as_of) FROM {accepted_days})) AS as_of FROM {ticker_universe}) u
LEFT JOIN {price_series} b ON b.ticker = u.ticker AND bar_date >= as_of - 120 AND bar_date < as_of
GROUP BY as_of, u.ticker
