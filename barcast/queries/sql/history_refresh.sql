WITH deliveries AS (SELECT *, fetched_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AS is_later FROM daily_bars),
first_build AS (
    WITH daily_bars AS (SELECT * FROM deliveries WHERE NOT is_later)
    SELECT ticker, count(*) AS rows_before FROM {build_history} GROUP BY ticker
), final_build AS (
    SELECT ticker, count(*) AS rows_after, avg(target) AS mean_target, avg(rsi_14) AS mean_rsi_14
    FROM {build_history} GROUP BY ticker
), delivered AS (
    SELECT ticker, bool_or(is_later) AS refreshed FROM deliveries JOIN {ticker_universe} USING (ticker)
    WHERE bar_date >= DATE '2018-01-01' AND bar_date < DATE '2025-10-31' GROUP BY ticker
)
SELECT ticker, refreshed, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
       mean_target, mean_rsi_14
FROM delivered LEFT JOIN first_build USING (ticker) LEFT JOIN final_build USING (ticker)
