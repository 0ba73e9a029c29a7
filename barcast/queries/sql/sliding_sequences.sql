WITH packed AS (
    SELECT ticker, sequence_length AS steps, list(bar_date ORDER BY bar_date) AS dates,
           list(features::FLOAT[] ORDER BY bar_date) AS vectors, list(target_scaled::FLOAT ORDER BY bar_date) AS labels
    FROM {scaled_features} JOIN {settings_load} USING (ticker) GROUP BY ticker, sequence_length
)
SELECT ticker, i - steps AS sample_no, dates[i + 1] AS bar_date, dates[i - steps + 1] AS first_date,
       vectors[i - steps + 1:i] AS x, labels[i + 1] AS y
FROM (SELECT *, unnest(range(steps, len(dates))) AS i FROM packed)
