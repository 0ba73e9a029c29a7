SELECT ticker, model_version, split_name, sample_no, y, y_hat,
       least(min(y) OVER w, min(y_hat) OVER w) AS axis_min, greatest(max(y) OVER w, max(y_hat) OVER w) AS axis_max
FROM {holdout_prices} WINDOW w AS (PARTITION BY ticker, model_version, split_name)
