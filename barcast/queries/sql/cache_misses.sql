WITH misses AS (
    SELECT ticker, model_version, prediction_date, prediction_date - 1 AS data_date,
           count(DISTINCT request_id) AS n_requests, min(received_at) AS first_received_at
    FROM {cache_lookup} JOIN service_requests USING (request_id) WHERE outcome = 'miss' GROUP BY ALL
)
SELECT m.*, model_path IS NOT NULL AS has_model, coalesce(n_rows, 0) AS n_snapshot_rows
FROM misses m LEFT JOIN {usable_models} USING (ticker, model_version)
LEFT JOIN {ingest_outcomes} o ON o.ticker = m.ticker AND o.as_of = m.data_date
