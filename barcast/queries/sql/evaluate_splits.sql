WITH pairs AS (SELECT struct_pack(ticker, model_version, split_name) AS id, y, y_hat FROM {holdout_prices})
SELECT * FROM {error_metrics}
