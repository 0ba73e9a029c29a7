WITH series AS (
    SELECT ticker AS series_id, (traded_at, trade_id) AS seq, trade_id, ticker, traded_at, quantity AS volume,
           price AS open_price, price AS high_price, price AS low_price, price AS close_price, price AS adj_close
    FROM {kept_trades}
)
SELECT * FROM {indicators}
