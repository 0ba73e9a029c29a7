SELECT trade_id, ticker, traded_at, ma9, bb_position, volatility_5d, relative_volume FROM {trade_indicators}
