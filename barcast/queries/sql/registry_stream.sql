SELECT ticker, n_versions, n_completed, model_version AS latest_version, next_version
FROM (SELECT ticker, count(*) FILTER (status = 'completed') AS n_completed FROM {current_records} GROUP BY ticker)
JOIN {next_version} USING (ticker) LEFT JOIN {latest_version} USING (ticker)
