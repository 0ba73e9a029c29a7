SELECT ticker, i - sequence_length AS sample_no, bar_date,
       CASE WHEN sample_no < floor((n - sequence_length) * train_ratio) THEN 'train'
            WHEN sample_no < floor((n - sequence_length) * (train_ratio + val_ratio)) THEN 'validation'
            ELSE 'test' END AS split_name,
       target
FROM {numbered_history} WHERE i >= sequence_length
