-- The labelled rows without a null of an enclosing `series` of daily bars.
SELECT * FROM (
    SELECT series_id AS ticker, seq AS bar_date, * EXCLUDE (series_id, seq),
           lead(adj_close) OVER (PARTITION BY series_id ORDER BY seq) AS target
    FROM {feature_values}
) WHERE COLUMNS(*) IS NOT NULL
