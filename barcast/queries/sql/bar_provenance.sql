-- For a table that is a single file with every column.
WITH delivered AS (
    SELECT ticker, count(*) AS n_rows, count(DISTINCT bar_date) AS n_days,
           min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM daily_bars
    GROUP BY ticker
), supplied AS (
    SELECT ticker, count(*) AS n_bars FROM {price_series} GROUP BY ticker
)
SELECT 'daily_bars.parquet' AS file_path, NULL::VARCHAR AS missing_columns, ticker, NULL::VARCHAR AS unsupplied_columns,
       n_rows, n_days, coalesce(n_bars, 0) AS n_current, n_days - n_current AS n_withdrawn, first_date, last_date
FROM delivered LEFT JOIN supplied USING (ticker)
