-- The settings in the `json_text` of the enclosing `texts`, without defaults.
WITH entries AS (
    SELECT id, key, json_type(document -> key) AS kind, document -> key AS value
    FROM (
        SELECT *, unnest(json_keys(document)) AS key
        FROM (SELECT id, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS document FROM texts)
    )
    WHERE regexp_full_match(key, '[A-Z_0-9]+')
), maps AS (
    SELECT id,
           map(list(key), list(CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS INTEGER) END)) AS whole,
           map(list(key), list(CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END)) AS number,
           map(list(key), list(CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END)) AS word,
           map(list(key), list(CASE WHEN kind = 'BOOLEAN' THEN value::BOOLEAN END)) AS flag,
           map(list(key), list(CASE WHEN kind = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
                                    THEN value ->> '$[*]' END)) AS words
    FROM entries GROUP BY id
)
SELECT id, word['TARGET_COL'] AS target_col, words['FEATURE_COLS'] AS feature_cols,
       words['DROP_COLUMNS'] AS drop_columns, number['TRAIN_RATIO'] AS train_ratio, number['VAL_RATIO'] AS val_ratio,
       whole['DF_SIZE'] AS df_size, whole['SEQUENCE_LENGTH'] AS sequence_length, whole['BATCH_SIZE'] AS batch_size,
       whole['INIT_HIDDEN_SIZE'] AS init_hidden_size, whole['SECOND_HIDDEN_SIZE'] AS second_hidden_size,
       whole['NUM_LAYERS'] AS num_layers, flag['USE_FC_LAYERS'] AS use_fc_layers,
       whole['FC_HIDDEN_1'] AS fc_hidden_1, whole['FC_HIDDEN_2'] AS fc_hidden_2, number['FC_DROPOUT'] AS fc_dropout,
       number['DROPOUT_VALUE'] AS dropout_value, number['LEARNING_RATE'] AS learning_rate,
       number['WEIGHT_DECAY'] AS weight_decay, whole['EPOCHS'] AS epochs,
       number['GRADIENT_CLIP_VAL'] AS gradient_clip_val, number['ES_MIN_DELTA'] AS es_min_delta,
       whole['ES_PATIENCE'] AS es_patience, number['RLR_FACTOR'] AS rlr_factor, whole['RLR_PATIENCE'] AS rlr_patience
FROM texts LEFT JOIN maps USING (id)
