WITH series AS (
    SELECT * FROM {daily_series} SEMI JOIN {ticker_universe} USING (ticker)
    WHERE bar_date >= DATE '2018-01-01' AND bar_date < DATE '2025-10-31'
)
SELECT * FROM {complete_rows}
