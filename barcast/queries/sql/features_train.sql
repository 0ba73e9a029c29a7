WITH series AS {daily_series} SELECT * FROM {complete_rows}
