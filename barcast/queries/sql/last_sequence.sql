SELECT ticker, model_version, CASE WHEN is_ok THEN 'ok' ELSE 'insufficient_history' END AS status, n_rows,
       min(bar_date) FILTER (is_ok) AS first_date, max(bar_date) FILTER (is_ok) AS last_date,
       list(vector ORDER BY bar_date) FILTER (is_ok) AS x
FROM (
    SELECT ticker, model_version, is_ok, n_rows, bar_date, list(scaled::FLOAT ORDER BY feature_no) AS vector
    FROM {serving_cells} GROUP BY ALL
) GROUP BY ALL
