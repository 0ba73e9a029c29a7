WITH RECURSIVE epochs AS (SELECT DISTINCT ticker, model_version, epoch_no, val_loss FROM epoch_logs),
logged AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker, model_version ORDER BY epoch_no) AS n
    FROM epochs WHERE val_loss IS NOT NULL
), walk AS (
    SELECT ticker, model_version, n, epoch_no, val_loss, val_loss AS mark, 0 AS waited FROM logged WHERE n = 1
    UNION ALL
    SELECT e.ticker, e.model_version, e.n, e.epoch_no, e.val_loss,
           CASE WHEN mark - e.val_loss > 0.0001 THEN e.val_loss ELSE mark END,
           CASE WHEN mark - e.val_loss > 0.0001 THEN 0 ELSE waited + 1 END
    FROM walk w JOIN logged e ON e.ticker = w.ticker AND e.model_version = w.model_version AND e.n = w.n + 1
), stops AS (
    SELECT ticker, model_version, min(epoch_no) AS stop_epoch
    FROM walk WHERE waited >= 15 OR NOT isfinite(val_loss) GROUP BY ALL
)
SELECT ticker, model_version, stop_epoch, count(*) FILTER (epoch_no > stop_epoch) AS n_saved,
       min(val_loss) FILTER (isfinite(val_loss) AND epoch_no <= coalesce(stop_epoch, epoch_no)) AS kept_val_loss,
       min(val_loss) FILTER (isfinite(val_loss)) AS best_val_loss
FROM epochs LEFT JOIN stops USING (ticker, model_version) GROUP BY ticker, model_version, stop_epoch
