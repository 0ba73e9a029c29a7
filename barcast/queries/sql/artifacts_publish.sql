SELECT ticker, model_version, sequence_length, len(feature_cols)::INTEGER AS n_features,
       lstm_widths[2:]::INTEGER[] AS lstm_sizes, head_widths[2:]::INTEGER[] AS head_sizes,
       len(numbers) - 2 * n_features - 2 AS n_weights,
       list_sum([abs(x) FOR x IN numbers[2 * n_features + 3:]]) AS weight_abs_sum, target_min, target_max
FROM {usable_models}
