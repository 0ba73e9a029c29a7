SELECT ticker, model_version, split_name, min(y_scaled) AS y_scaled_min, max(y_scaled) AS y_scaled_max,
       min(y_hat_scaled) AS y_hat_scaled_min, max(y_hat_scaled) AS y_hat_scaled_max, min(y) AS y_min, max(y) AS y_max,
       min(y_hat) AS y_hat_min, max(y_hat) AS y_hat_max, min(y_scaled) < 0 OR max(y_scaled) > 1 AS label_out_of_range
FROM {holdout_prices} GROUP BY ALL
