SELECT ticker, model_version, feature_no, feature_name, min(scaled) AS scaled_min, max(scaled) AS scaled_max,
       count(*) FILTER (scaled < -1e-9) AS n_below, count(*) FILTER (scaled > 1 + 1e-9) AS n_above,
       n_below + n_above > 0 AS out_of_range
FROM {serving_cells} WHERE is_ok GROUP BY ticker, model_version, feature_no, feature_name
