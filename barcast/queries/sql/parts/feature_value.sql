-- The value of the enclosing row's feature `feature_name`.
[open_price, high_price, low_price, close_price, adj_close, volume, dividends, stock_splits,
       rsi_7, rsi_14, macd_histogram, ma3, ma5, ma9, distance_ma3, distance_ma9, return_1d, return_3d, roc_3,
       volatility_5d, volatility_ratio, relative_volume, volume_ratio_5, bb_position, stoch_k, gap
][list_position({feature_names}, feature_name)]
