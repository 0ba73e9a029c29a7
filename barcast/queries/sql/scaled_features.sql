SELECT ticker, bar_date, list(scaled ORDER BY feature_no) FILTER (scaler_role = 'feature') AS features,
       max(scaled) FILTER (scaler_role = 'target') AS target_scaled
FROM (
    SELECT *, max(value) OVER w - min(value) OVER w AS spread,
           (value - min(value) OVER w) / CASE WHEN spread < 1e-9 THEN 1 ELSE spread END AS scaled
    FROM {history_cells} WINDOW w AS (PARTITION BY ticker, scaler_role, feature_no)
) GROUP BY ALL
