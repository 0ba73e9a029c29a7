-- At each instant of a change, the newest of the ticker's records that are completed then.
WITH writes AS (
    SELECT *, lead(written_at) OVER w AS replaced_at, lag(status) OVER w AS earlier_status
    FROM (SELECT DISTINCT ticker, model_version, status, written_at, write_id FROM version_writes)
    WINDOW w AS (PARTITION BY ticker, model_version ORDER BY written_at, write_id)
)
SELECT ticker, serving_since, (
    SELECT arg_max(model_version, (written_at, write_id)) FROM writes
    WHERE ticker = changes.ticker AND status = 'completed' AND written_at <= serving_since
      AND (replaced_at IS NULL OR replaced_at > serving_since)
) AS serving_version
FROM (SELECT DISTINCT ticker, written_at AS serving_since FROM writes WHERE 'completed' IN (status, earlier_status)) changes
