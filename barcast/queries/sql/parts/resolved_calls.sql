SELECT call_id, called_at, timezone('America/Sao_Paulo', called_at)::DATE AS today,
       CASE WHEN coalesce(date_param, '') = '' THEN today
            WHEN regexp_full_match(date_param, '\d{4}-\d\d?-\d\d?') THEN try_cast(date_param AS DATE) END AS as_of,
       CASE WHEN as_of IS NULL THEN 'invalid_date' WHEN as_of > today THEN 'future_date' ELSE 'completed' END AS status
FROM snapshot_calls
