-- The training rows of the tickers with valid settings, numbered from 0, beside those settings.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS i, count(*) OVER (PARTITION BY ticker) AS n
FROM {features_train} JOIN {settings_load} USING (ticker) WHERE is_valid
