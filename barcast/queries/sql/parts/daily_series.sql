SELECT ticker AS series_id, bar_date AS seq, * FROM {price_series}
