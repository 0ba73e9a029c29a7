SELECT ticker, model_version, written_at FROM {current_records} WHERE status = 'completed'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY written_at DESC, write_id DESC) = 1
