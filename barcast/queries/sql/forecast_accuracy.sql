WITH outcomes AS {forecast_outcomes}, pairs AS (
    SELECT struct_pack(ticker, model_version) AS id, actual_price AS y, predicted_price AS y_hat
    FROM outcomes WHERE actual_price IS NOT NULL AND isfinite(predicted_price)
)
SELECT ticker, model_version, n_forecasts, coalesce(n_samples, 0) AS n_scored, last_prediction_date,
       mae, mse, rmse, mape, r2, directional_accuracy
FROM (
    SELECT ticker, model_version, count(*) AS n_forecasts, max(prediction_date) AS last_prediction_date
    FROM outcomes GROUP BY ALL
) LEFT JOIN {error_metrics} USING (ticker, model_version)
