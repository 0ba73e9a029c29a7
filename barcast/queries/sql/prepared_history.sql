SELECT ticker, bar_date, i AS row_no, n AS n_rows,
       list(feature_name ORDER BY place) AS column_names,
       list(CASE WHEN feature_name = 'target' THEN target ELSE {feature_value} END ORDER BY place) AS column_values
FROM (
    SELECT *, unnest(names) AS feature_name, generate_subscripts(names, 1) AS place
    FROM (SELECT *, {feature_names} || ['target'] AS names FROM {numbered_history})
)
WHERE NOT list_contains(drop_columns, feature_name)
GROUP BY ticker, bar_date, i, n
