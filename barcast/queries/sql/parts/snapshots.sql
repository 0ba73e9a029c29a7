-- The snapshots of the enclosing `days`.
WITH series AS (
    SELECT struct_pack(as_of, ticker) AS series_id, bar_date AS seq, *
    FROM {price_series} SEMI JOIN {ticker_universe} USING (ticker)
    JOIN days ON bar_date >= as_of - 120 AND bar_date < as_of
)
SELECT series_id.as_of, series_id.ticker, seq AS bar_date, * EXCLUDE (series_id, seq) FROM {filled_values}
