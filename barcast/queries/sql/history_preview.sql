SELECT ticker, bar_date, i AS row_no, feature_name AS column_name,
       CASE WHEN feature_name = 'target' THEN target ELSE {feature_value} END AS value
FROM (SELECT *, unnest({feature_names} || ['target']) AS feature_name FROM {numbered_history})
WHERE (i < 50 OR i >= n - 10) AND NOT list_contains(drop_columns, feature_name)
