SELECT ticker, bar_date, gap FROM {daily_indicators}
