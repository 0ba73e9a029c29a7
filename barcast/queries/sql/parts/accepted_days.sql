SELECT as_of, max(called_at) AS built_at FROM {resolved_calls} WHERE status = 'completed' GROUP BY as_of
