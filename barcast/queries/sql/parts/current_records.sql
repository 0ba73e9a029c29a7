SELECT * FROM version_writes
QUALIFY row_number() OVER (PARTITION BY ticker, model_version ORDER BY written_at DESC, write_id DESC) = 1
