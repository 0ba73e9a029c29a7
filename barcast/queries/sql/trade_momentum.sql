SELECT trade_id, ticker, traded_at, rsi_7, rsi_14, macd_histogram FROM {trade_indicators}
