WITH records AS (SELECT * FROM {current_records} WHERE metrics IS NOT NULL),
texts AS (SELECT write_id AS id, hyperparams AS json_text FROM records),
figures AS (SELECT ticker, model_version, write_id AS id, metrics.validation AS v, metrics.test AS t FROM records)
SELECT request_id, ticker, model_version,
       CASE WHEN NOT is_valid THEN 'invalid_request' WHEN model_version IS NULL THEN 'no_version'
            WHEN id IS NULL THEN 'no_metrics' ELSE 'ok' END AS status,
       CASE WHEN NOT isnan(v.mae) THEN v.mae END AS val_mae,
       CASE WHEN NOT isnan(v.mse) THEN v.mse END AS val_mse,
       CASE WHEN NOT isnan(v.rmse) THEN v.rmse END AS val_rmse,
       CASE WHEN NOT isnan(v.mape) THEN v.mape END AS val_mape,
       CASE WHEN NOT isnan(v.r2) THEN v.r2 END AS val_r2,
       CASE WHEN NOT isnan(v.directional_accuracy) THEN v.directional_accuracy END AS val_directional_accuracy,
       CASE WHEN NOT isnan(t.mae) THEN t.mae END AS test_mae,
       CASE WHEN NOT isnan(t.mse) THEN t.mse END AS test_mse,
       CASE WHEN NOT isnan(t.rmse) THEN t.rmse END AS test_rmse,
       CASE WHEN NOT isnan(t.mape) THEN t.mape END AS test_mape,
       CASE WHEN NOT isnan(t.r2) THEN t.r2 END AS test_r2,
       CASE WHEN NOT isnan(t.directional_accuracy) THEN t.directional_accuracy END AS test_directional_accuracy,
       sequence_length, batch_size, learning_rate, dropout_value, weight_decay, gradient_clip_val,
       init_hidden_size, second_hidden_size
FROM {resolved_requests} LEFT JOIN figures USING (ticker, model_version) LEFT JOIN {typed_settings} USING (id)
WHERE endpoint = 'metrics'
