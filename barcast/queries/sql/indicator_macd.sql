SELECT ticker, bar_date, ema12, ema26, macd, macd_signal, macd_histogram FROM {daily_indicators}
