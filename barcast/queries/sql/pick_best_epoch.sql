SELECT ticker, model_version, n_epochs, epoch_no AS best_epoch, val_loss,
       CASE WHEN isfinite(train_loss) THEN train_loss END AS train_loss,
       CASE WHEN isfinite(learning_rate) THEN learning_rate END AS learning_rate
FROM (SELECT ticker, model_version, count(DISTINCT epoch_no) AS n_epochs FROM epoch_logs GROUP BY ALL)
LEFT JOIN (
    SELECT * FROM epoch_logs WHERE isfinite(val_loss)
    QUALIFY row_number() OVER (PARTITION BY ticker, model_version ORDER BY val_loss, epoch_no) = 1
) USING (ticker, model_version)
