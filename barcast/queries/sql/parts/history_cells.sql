-- One row for each configured feature of each training row, and one for its target.
WITH history AS MATERIALIZED {numbered_history}
SELECT ticker, bar_date, 'feature' AS scaler_role, (place - 1)::INTEGER AS feature_no, feature_name,
       {feature_value} AS value
FROM (SELECT *, unnest(feature_cols) AS feature_name, generate_subscripts(feature_cols, 1) AS place FROM history)
UNION ALL
SELECT ticker, bar_date, 'target', 0, 'target', target FROM history
