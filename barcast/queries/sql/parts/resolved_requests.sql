SELECT r.*, coalesce(requested_version, l.model_version) AS model_version
FROM {parsed_requests} r LEFT JOIN {latest_version} l USING (ticker)
