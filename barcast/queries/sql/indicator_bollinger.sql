SELECT ticker, bar_date, bb_lower, bb_upper, bb_position FROM {daily_indicators}
