WITH pairs AS (
    SELECT struct_pack(ticker, split_name, baseline) AS id, target AS y, y_hat
    FROM {temporal_split} JOIN (
        SELECT ticker, bar_date, unnest(['last_price', 'ma5']) AS baseline,
               unnest([lag(adj_close) OVER w, lag(ma5) OVER w]) AS y_hat
        FROM {features_train} WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
    ) USING (ticker, bar_date)
    WHERE split_name <> 'train'
)
SELECT * FROM {error_metrics}
