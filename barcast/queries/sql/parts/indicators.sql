-- Every indicator for the enclosing `series`, whose rows are grouped by series_id and ordered by seq.
WITH RECURSIVE moved AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n,
           greatest(coalesce(adj_close - lag(adj_close) OVER w, 0), 0) AS gain,
           greatest(coalesce(lag(adj_close) OVER w - adj_close, 0), 0) AS loss,
           100 * (adj_close / nullif(lag(adj_close) OVER w, 0) - 1) AS return_1d,
           100 * (adj_close / nullif(lag(adj_close, 3) OVER w, 0) - 1) AS return_3d,
           lag(adj_close, 3) OVER w AS base_3, lag(close_price) OVER w AS previous_close
    FROM series WINDOW w AS (PARTITION BY series_id ORDER BY seq)
), smoothed AS (
    SELECT series_id, n, gain AS g7, loss AS l7, gain AS g14, loss AS l14,
           adj_close AS ema12, adj_close AS ema26, 0::DOUBLE AS macd_signal
    FROM moved WHERE n = 1
    UNION ALL
    SELECT m.series_id, m.n,
           (1 - 1 / 7) * g7 + gain / 7, (1 - 1 / 7) * l7 + loss / 7,
           (1 - 1 / 14) * g14 + gain / 14, (1 - 1 / 14) * l14 + loss / 14,
           (1 - 2 / 13) * ema12 + 2 / 13 * adj_close AS fast, (1 - 2 / 27) * ema26 + 2 / 27 * adj_close AS slow,
           (1 - 2 / 10) * macd_signal + 2 / 10 * (fast - slow)
    FROM smoothed s JOIN moved m ON m.series_id = s.series_id AND m.n = s.n + 1
), rolled AS (
    SELECT *,
           CASE WHEN n >= 3 THEN avg(adj_close) OVER (w ROWS 2 PRECEDING) END AS ma3,
           CASE WHEN n >= 5 THEN avg(adj_close) OVER w5 END AS ma5,
           CASE WHEN n >= 9 THEN avg(adj_close) OVER (w ROWS 8 PRECEDING) END AS ma9,
           CASE WHEN n >= 20 THEN avg(adj_close) OVER w20 END AS mean20,
           CASE WHEN n < 20 THEN NULL WHEN min(adj_close) OVER w20 = max(adj_close) OVER w20 THEN 0
                ELSE stddev_samp(adj_close) OVER w20 END AS sd20,
           CASE WHEN count(return_1d) OVER w5 = 5 THEN stddev_samp(return_1d) OVER w5 END AS volatility_5d,
           CASE WHEN count(return_1d) OVER w10 < 10 THEN NULL
                WHEN min(return_1d) OVER w10 = max(return_1d) OVER w10 THEN 0
                ELSE stddev_samp(return_1d) OVER w10 END AS volatility_10d,
           CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume20,
           CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume5,
           CASE WHEN count(low_price) OVER w5 = 5 THEN min(low_price) OVER w5 END AS lo,
           CASE WHEN count(high_price) OVER w5 = 5 THEN max(high_price) OVER w5 END AS hi
    FROM moved
    WINDOW w AS (PARTITION BY series_id ORDER BY n),
           w5 AS (PARTITION BY series_id ORDER BY n ROWS 4 PRECEDING),
           w10 AS (PARTITION BY series_id ORDER BY n ROWS 9 PRECEDING),
           w20 AS (PARTITION BY series_id ORDER BY n ROWS 19 PRECEDING)
)
SELECT *,
       CASE WHEN l7 = 0 THEN 50 ELSE 100 - 100 / (1 + g7 / l7) END AS rsi_7,
       CASE WHEN l14 = 0 THEN 50 ELSE 100 - 100 / (1 + g14 / l14) END AS rsi_14,
       ema12 - ema26 AS macd, ema12 - ema26 - macd_signal AS macd_histogram,
       CASE WHEN ma3 = 0 THEN 0 ELSE 100 * (adj_close - ma3) / ma3 END AS distance_ma3,
       CASE WHEN ma9 = 0 THEN 0 ELSE 100 * (adj_close - ma9) / ma9 END AS distance_ma9,
       CASE WHEN base_3 = 0 THEN 0 ELSE return_3d END AS roc_3,
       CASE WHEN volatility_10d = 0 THEN 1 ELSE volatility_5d / volatility_10d END AS volatility_ratio,
       CASE WHEN volume20 = 0 THEN 1 ELSE volume / volume20 END AS relative_volume,
       CASE WHEN volume5 = 0 THEN 1 ELSE volume / volume5 END AS volume_ratio_5,
       mean20 - 2 * sd20 AS bb_lower, mean20 + 2 * sd20 AS bb_upper,
       CASE WHEN sd20 = 0 THEN 0.5 ELSE (adj_close - bb_lower) / (bb_upper - bb_lower) END AS bb_position,
       CASE WHEN hi = lo THEN 50 ELSE 100 * (close_price - lo) / (hi - lo) END AS stoch_k,
       CASE WHEN previous_close = 0 THEN 0 ELSE 100 * (open_price - previous_close) / previous_close END AS gap
FROM rolled JOIN smoothed USING (series_id, n)
