WITH priced AS (SELECT DISTINCT ticker, true AS has_bars FROM {price_series}),
sizes AS (SELECT ticker, count(*) AS n FROM {features_train} GROUP BY ticker),
samples AS (
    SELECT ticker, count(*) FILTER (split_name = 'train') AS train, count(*) FILTER (split_name = 'validation') AS val,
           count(*) FILTER (split_name = 'test') AS test
    FROM {temporal_split} GROUP BY ticker
)
SELECT ticker,
       CASE WHEN is_valid IS NULL THEN 'no_params' WHEN NOT is_valid THEN 'bad_params'
            WHEN has_bars IS NULL THEN 'no_history' WHEN n IS NULL THEN 'empty_history'
            WHEN train > 0 AND val > 0 AND test > 0 THEN 'ready' ELSE 'too_short' END AS status,
       coalesce(n, 0) AS n_rows, CASE WHEN is_valid THEN sequence_length END AS sequence_length,
       CASE WHEN is_valid THEN coalesce(train, 0) END AS n_train, CASE WHEN is_valid THEN coalesce(val, 0) END AS n_val,
       CASE WHEN is_valid THEN coalesce(test, 0) END AS n_test
FROM {ticker_universe} FULL JOIN {settings_load} USING (ticker) FULL JOIN priced USING (ticker)
LEFT JOIN sizes USING (ticker) LEFT JOIN samples USING (ticker)
