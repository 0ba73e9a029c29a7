SELECT ticker, model_version, (row_number() OVER w)::INTEGER AS run_no, metrics.test.mae AS test_mae,
       lag(model_version) OVER w AS previous_version, test_mae - lag(test_mae) OVER w AS mae_change,
       coalesce(test_mae < min(test_mae) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
           AS is_best_so_far
FROM {current_records} WHERE status = 'completed' AND isfinite(metrics.test.mae)
WINDOW w AS (PARTITION BY ticker ORDER BY written_at, write_id)
