SELECT ticker, bar_date, stoch_k FROM {daily_indicators}
