SELECT series_id, seq,
       coalesce(
           last_value(COLUMNS(* EXCLUDE (series_id, seq)) IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
           first_value(COLUMNS(* EXCLUDE (series_id, seq)) IGNORE NULLS)
               OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
       ) AS '\0'
FROM {feature_values} WINDOW w AS (PARTITION BY series_id ORDER BY seq)
