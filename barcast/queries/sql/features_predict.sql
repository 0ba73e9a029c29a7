WITH series AS {daily_series}
SELECT series_id AS ticker, seq AS bar_date, * EXCLUDE (series_id, seq) FROM {filled_values}
