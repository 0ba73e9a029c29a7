SELECT ticker, bar_date, return_1d, return_3d, roc_3 FROM {daily_indicators}
