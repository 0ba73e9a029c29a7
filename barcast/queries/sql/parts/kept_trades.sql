SELECT DISTINCT trade_id, ticker, traded_at, price, coalesce(quantity, 0) AS quantity
FROM trades WHERE isfinite(price) AND price > 0
