SELECT * FROM (
    SELECT *, {feature_names} AS known,
           [len(feature_cols)] || [len(l.b_ih) // 4 FOR l IN lstm_layers] AS lstm_widths,
           [len(lstm_layers[-1].b_ih) // 4] || [len(l.b) FOR l IN head_layers] AS head_widths,
           feature_min || feature_max || [target_min, target_max]
               || flatten([l.w_ih || l.w_hh || l.b_ih || l.b_hh FOR l IN lstm_layers])
               || flatten([l.w || l.b FOR l IN head_layers]) AS numbers
    FROM model_artifacts
)
WHERE sequence_length > 0 AND len(lstm_layers) > 0 AND len(head_layers) > 0 AND head_widths[-1] = 1
  AND list_has_all(known, feature_cols) AND list_count(feature_cols) = len(feature_cols)
  AND len(feature_min) = len(feature_cols) AND len(feature_max) = len(feature_cols)
  AND list_min(lstm_widths || head_widths) > 0 AND len([x FOR x IN numbers IF isfinite(x)]) = len(numbers)
  AND len(lstm_layers) = len(list_filter(lstm_layers, lambda l, i:
          len(l.b_ih) = 4 * lstm_widths[i + 1] AND len(l.b_hh) = len(l.b_ih)
          AND len(l.w_ih) = len(l.b_ih) * lstm_widths[i] AND len(l.w_hh) = len(l.b_ih) * lstm_widths[i + 1]))
  AND len(head_layers) = len(list_filter(head_layers, lambda l, i: len(l.w) = len(l.b) * head_widths[i]))
