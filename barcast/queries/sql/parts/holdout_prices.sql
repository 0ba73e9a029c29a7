SELECT ticker, model_version, split_name, sample_no, y_scaled::DOUBLE AS y_scaled, y_hat_scaled::DOUBLE AS y_hat_scaled,
       y_scaled::DOUBLE * coalesce(nullif(target_max - target_min, 0), 1) + target_min AS y,
       y_hat_scaled::DOUBLE * coalesce(nullif(target_max - target_min, 0), 1) + target_min AS y_hat
FROM (SELECT DISTINCT * FROM holdout_outputs) JOIN model_artifacts USING (ticker, model_version)
WHERE isfinite(y_scaled) AND isfinite(y_hat_scaled) AND isfinite(target_min) AND isfinite(target_max)
