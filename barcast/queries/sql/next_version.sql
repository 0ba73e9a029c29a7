SELECT ticker,
       'v' || (coalesce(max(
           CASE WHEN regexp_full_match(model_version, 'v[0-9]{1,9}') THEN model_version[2:]::BIGINT END
       ), 0) + 1) AS next_version,
       count(DISTINCT model_version) AS n_versions
FROM version_writes FULL JOIN {ticker_universe} USING (ticker) GROUP BY ALL
