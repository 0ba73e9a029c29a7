SELECT ticker, timezone('America/Sao_Paulo', traded_at)::DATE AS bar_date,
       first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id) AS close_price, sum(quantity)::BIGINT AS volume, count(*) AS n_trades
FROM {kept_trades} GROUP BY ALL
