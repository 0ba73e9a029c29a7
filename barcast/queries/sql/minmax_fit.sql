SELECT ticker, scaler_role, feature_no, feature_name, min(value) AS data_min, max(value) AS data_max
FROM {history_cells} GROUP BY ALL
