SELECT ticker, bar_date, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS row_no, adj_close, target
FROM (
    SELECT * FROM {numbered_history} WHERE adj_close >= 25 AND bar_date >= DATE '2020-01-01'
    QUALIFY df_size IS NULL OR row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) <= df_size
)
