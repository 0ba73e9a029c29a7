SELECT call_id, status, c.as_of, t.as_of - 120 AS period_start, n_successful, n_failed, n_rows
FROM {resolved_calls} c LEFT JOIN (
    SELECT as_of, count(*) FILTER (outcome = 'ok') AS n_successful, count(*) FILTER (outcome <> 'ok') AS n_failed,
           sum(n_rows)::BIGINT AS n_rows
    FROM {ingest_outcomes} GROUP BY as_of
) t ON t.as_of = c.as_of AND status = 'completed'
