SELECT ticker, bar_date, relative_volume, volume_ratio_5 FROM {daily_indicators}
