SELECT ticker, bar_date, ma3, ma5, ma9, distance_ma3, distance_ma9 FROM {daily_indicators}
