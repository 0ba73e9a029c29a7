WITH first_unseen AS (
    SELECT ticker, max(bar_date) FILTER (split_name = 'train') AS day FROM {temporal_split}
    GROUP BY ticker HAVING count(DISTINCT split_name) = 3
), bounds AS (
    SELECT ticker, feature_no, feature_name, min(value) AS low, max(value) - min(value) AS spread,
           min(value) FILTER (bar_date < day) AS seen_low, max(value) FILTER (bar_date < day) AS seen_high
    FROM {history_cells} JOIN first_unseen USING (ticker) WHERE scaler_role = 'feature' GROUP BY ALL
)
SELECT ticker, feature_no, feature_name,
       CASE WHEN spread < 1e-9 THEN 0 ELSE (seen_low - low) / spread END AS train_low,
       CASE WHEN spread < 1e-9 THEN 0 ELSE (seen_high - low) / spread END AS train_high,
       CASE WHEN spread < 1e-9 THEN 0 ELSE 1 - (seen_high - seen_low) / spread END AS leaked_share
FROM bounds
