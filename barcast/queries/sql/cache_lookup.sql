SELECT request_id, ticker, model_version, prediction_date,
       CASE WHEN NOT is_valid THEN 'invalid_request' WHEN model_version IS NULL THEN 'no_version'
            WHEN record_id IS NOT NULL THEN 'hit' ELSE 'miss' END AS outcome,
       predicted_price, written_at AS cached_at
FROM {resolved_requests} LEFT JOIN {predictions_upsert} USING (ticker, model_version, prediction_date)
WHERE endpoint = 'predict'
