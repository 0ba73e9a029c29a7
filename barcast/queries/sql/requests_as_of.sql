WITH timeline AS MATERIALIZED {serving_timeline},
first_calls AS (
    SELECT as_of AS data_date, min(called_at) AS called_at FROM {resolved_calls} WHERE status = 'completed' GROUP BY ALL
), resolved AS MATERIALIZED (
    SELECT *, coalesce(requested_version, (
        SELECT serving_version FROM timeline t WHERE t.ticker = r.ticker AND serving_since <= received_at
        ORDER BY serving_since DESC LIMIT 1
    )) AS model_version
    FROM {parsed_requests} r LEFT JOIN first_calls USING (data_date) WHERE endpoint = 'predict'
), probed AS (
    SELECT r.*, predicted_price, written_at AS cached_at
    FROM resolved r LEFT JOIN prediction_writes w
        ON w.ticker = r.ticker AND w.model_version = r.model_version AND w.prediction_date = r.prediction_date
        AND written_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT request_id, ticker, model_version, prediction_date,
       CASE WHEN NOT is_valid THEN 'invalid_request' WHEN model_version IS NULL THEN 'no_version'
            WHEN cached_at IS NOT NULL THEN 'hit' ELSE 'miss' END AS outcome,
       predicted_price, cached_at,
       CASE WHEN called_at <= received_at AND ticker IN (SELECT ticker FROM {ticker_universe}) THEN greatest(called_at, (
           SELECT max(fetched_at) FROM daily_bars b
           WHERE b.ticker = p.ticker AND fetched_at <= received_at AND bar_date BETWEEN data_date - 120 AND data_date - 1
       )) END AS snapshot_available_at
FROM probed p
