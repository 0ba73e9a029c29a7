WITH samples AS MATERIALIZED {temporal_split}
SELECT ticker, split_name, count(*) AS n_samples,
       count(*) FILTER (target < train_min OR target > train_max) AS n_outside, train_min, train_max,
       min(target) AS y_min, max(target) AS y_max, y_min - train_min AS gap_min, y_max - train_max AS gap_max,
       n_outside > 0 AS out_of_range
FROM samples JOIN (
    SELECT ticker, min(target) AS train_min, max(target) AS train_max
    FROM samples WHERE split_name = 'train' GROUP BY ticker
) USING (ticker)
WHERE split_name <> 'train' GROUP BY ticker, split_name, train_min, train_max
