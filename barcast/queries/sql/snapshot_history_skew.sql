SELECT as_of, ticker, count(*) AS n_rows, avg(abs(s.rsi_14 - w.rsi_14)) AS rsi_14_mean_abs,
       avg(abs(s.macd_histogram - w.macd_histogram)) AS macd_mean_abs,
       arg_max(s.rsi_14 - w.rsi_14, bar_date) AS rsi_14_last,
       arg_max(s.macd_histogram - w.macd_histogram, bar_date) AS macd_last
FROM {snapshot_backfill} s JOIN {features_predict} w USING (ticker, bar_date) GROUP BY ALL
