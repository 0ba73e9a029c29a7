-- The metrics of the enclosing `pairs` of y and y_hat, grouped by the fields of the struct `id`.
SELECT unnest(id), count(*) AS n_samples, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       100 * avg(abs(e / CASE WHEN y = 0 THEN 1 ELSE y END)) AS mape,
       CASE WHEN count(*) = 1 THEN NULL WHEN max(y) - min(y) < 1e-9 THEN (max(abs(e)) < 1e-9)::DOUBLE
            ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
       avg((CASE WHEN abs(y - mean) < 1e-9 THEN 0 ELSE sign(y - mean) END
            = CASE WHEN abs(y_hat - mean) < 1e-9 THEN 0 ELSE sign(y_hat - mean) END)::DOUBLE) AS directional_accuracy
FROM (SELECT *, y - y_hat AS e, avg(y) OVER (PARTITION BY id) AS mean FROM pairs) GROUP BY id
