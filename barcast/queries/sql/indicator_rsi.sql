SELECT ticker, bar_date, gain, loss, rsi_7, rsi_14 FROM {daily_indicators}
