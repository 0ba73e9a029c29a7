SELECT ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'Dividends', 'Stock Splits',
        'rsi_7', 'rsi_14', 'macd_histogram', 'ma3', 'ma5', 'ma9', 'distance_ma3', 'distance_ma9',
        'return_1d', 'return_3d', 'roc_3', 'volatility_5d', 'volatility_ratio', 'relative_volume', 'volume_ratio_5',
        'bb_position', 'stoch_k', 'gap']
