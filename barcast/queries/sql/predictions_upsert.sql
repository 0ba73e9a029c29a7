SELECT ticker, model_version, prediction_date, concat_ws('_', ticker, model_version, prediction_date) AS record_id,
       data_date, predicted_price, written_at
FROM prediction_writes
QUALIFY row_number() OVER (
    PARTITION BY ticker, model_version, prediction_date ORDER BY written_at DESC, write_id DESC
) = 1
