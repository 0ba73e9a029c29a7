WITH splits AS {evaluate_splits}
SELECT ticker, model_version, v.mae AS val_mae, v.mse AS val_mse, v.rmse AS val_rmse, v.mape AS val_mape,
       v.r2 AS val_r2, v.directional_accuracy AS val_directional_accuracy,
       t.mae AS test_mae, t.mse AS test_mse, t.rmse AS test_rmse, t.mape AS test_mape,
       t.r2 AS test_r2, t.directional_accuracy AS test_directional_accuracy,
       t.rmse / nullif(v.rmse, 0) AS rmse_ratio, v.r2 - t.r2 AS r2_drop
FROM (SELECT * FROM splits WHERE split_name = 'validation') v
FULL JOIN (SELECT * FROM splits WHERE split_name = 'test') t USING (ticker, model_version)
