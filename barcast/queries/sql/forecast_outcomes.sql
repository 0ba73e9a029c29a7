SELECT f.ticker, model_version, prediction_date, predicted_price, bar_date AS actual_date, adj_close AS actual_price,
       adj_close - predicted_price AS price_error
FROM {predictions_upsert} f ASOF LEFT JOIN {price_series} b ON f.ticker = b.ticker AND prediction_date <= bar_date
