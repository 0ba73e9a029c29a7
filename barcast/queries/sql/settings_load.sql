WITH texts AS (
    SELECT regexp_extract(file_name, '^hyperparameters/([^/]+)\.json$', 1) AS id, json_text
    FROM ticker_settings WHERE id <> ''
), filled AS (
    SELECT * REPLACE (
        coalesce(drop_columns, []) AS drop_columns, coalesce(train_ratio, 0.75) AS train_ratio,
        coalesce(val_ratio, 0.15) AS val_ratio, coalesce(use_fc_layers, false) AS use_fc_layers,
        coalesce(fc_hidden_1, 64) AS fc_hidden_1, coalesce(fc_hidden_2, 32) AS fc_hidden_2,
        coalesce(fc_dropout, 0.1) AS fc_dropout, coalesce(gradient_clip_val, 1.5) AS gradient_clip_val,
        coalesce(es_min_delta, 0.0001) AS es_min_delta, coalesce(es_patience, 15) AS es_patience
    ) FROM {typed_settings}
)
SELECT id AS ticker,
       coalesce(
           target_col = 'target' AND len(feature_cols) > 0 AND list_unique(feature_cols) = len(feature_cols)
           AND list_has_all({feature_names}, feature_cols)
           AND NOT list_has_any(drop_columns, feature_cols || ['target'])
           AND train_ratio > 0 AND val_ratio > 0 AND train_ratio + val_ratio < 1 AND coalesce(df_size, 1) > 0
           AND sequence_length > 0 AND batch_size > 0 AND init_hidden_size > 0 AND second_hidden_size > 0
           AND num_layers > 0 AND fc_hidden_1 > 0 AND fc_hidden_2 > 0 AND epochs > 0 AND es_patience > 0
           AND rlr_patience > 0 AND fc_dropout >= 0 AND fc_dropout < 1 AND dropout_value >= 0 AND dropout_value < 1
           AND rlr_factor >= 0 AND rlr_factor < 1 AND learning_rate >= 0 AND weight_decay >= 0
           AND gradient_clip_val >= 0 AND es_min_delta >= 0,
           false
       ) AS is_valid,
       * EXCLUDE (id)
FROM filled
