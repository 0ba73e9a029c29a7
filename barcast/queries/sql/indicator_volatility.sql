SELECT ticker, bar_date, volatility_5d, volatility_10d, volatility_ratio FROM {daily_indicators}
