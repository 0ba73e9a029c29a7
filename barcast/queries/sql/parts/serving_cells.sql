-- One row per feature and snapshot row of the newest input of each serving model.
SELECT ticker, model_version, n_rows, bar_date, (place - 1)::INTEGER AS feature_no, feature_name,
       (value - feature_min[place]) / coalesce(nullif(feature_max[place] - feature_min[place], 0), 1) AS scaled,
       n_rows >= sequence_length AND bool_and(value IS NOT NULL) OVER (PARTITION BY ticker) AS is_ok
FROM (
    SELECT *, {feature_value} AS value
    FROM (
        SELECT *, count(*) OVER (PARTITION BY ticker) AS n_rows,
               row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS age
        FROM {build_snapshot}
    ) JOIN (
        SELECT ticker, model_version, sequence_length, feature_min, feature_max,
               unnest(feature_cols) AS feature_name, generate_subscripts(feature_cols, 1) AS place
        FROM {usable_models} JOIN {latest_version} USING (ticker, model_version)
    ) USING (ticker)
    WHERE age <= sequence_length
)
