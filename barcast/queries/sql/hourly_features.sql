WITH series AS (SELECT ticker AS series_id, bar_start AS seq, close_price AS adj_close, * FROM {resample_hourly})
SELECT ticker, bar_start, close_price, volume,
       rsi_7, rsi_14, macd_histogram, ma3, ma5, ma9, distance_ma3, distance_ma9, return_1d, return_3d, roc_3,
       volatility_5d, volatility_ratio, relative_volume, volume_ratio_5, bb_position, stoch_k, gap
FROM {indicators}
