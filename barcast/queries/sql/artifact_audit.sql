SELECT ticker, model_version,
       CASE WHEN status IS NULL THEN 'unregistered' WHEN status <> 'completed' THEN 'not_completed'
            WHEN a.model_path IS NULL THEN 'no_artifact'
            WHEN a.feature_min IS NULL OR a.feature_max IS NULL OR a.target_min IS NULL OR a.target_max IS NULL
                THEN 'no_scaler'
            WHEN u.model_path IS NULL THEN 'unusable' WHEN metrics IS NULL THEN 'no_metrics' ELSE 'ok' END AS finding,
       l.written_at IS NOT NULL AS is_latest
FROM {current_records} FULL JOIN model_artifacts a USING (ticker, model_version)
LEFT JOIN {usable_models} u USING (ticker, model_version) LEFT JOIN {latest_version} l USING (ticker, model_version)
