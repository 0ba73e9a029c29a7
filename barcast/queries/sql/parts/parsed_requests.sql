WITH bodies AS (
    SELECT DISTINCT request_id, endpoint, received_at, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS body
    FROM service_requests
), counted AS (
    SELECT *, body -> 'ticker' AS t, CASE WHEN endpoint IN ('predict', 'metrics') THEN body -> 'version' END AS v,
           CASE WHEN endpoint = 'predict' THEN body -> 'date' END AS d
    FROM bodies
), cleaned AS (
    SELECT *, upper(regexp_replace(t ->> '$', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name,
           regexp_replace(v ->> '$', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS label,
           CASE WHEN coalesce(d ->> '$', '') = '' THEN timezone('America/Sao_Paulo', received_at)::DATE
                WHEN regexp_full_match(d ->> '$', '\d{4}-\d\d?-\d\d?') THEN try_cast(d ->> '$' AS DATE) END AS day
    FROM counted
)
SELECT request_id, endpoint, received_at,
       coalesce(json_type(body) = 'OBJECT' AND json_type(t) = 'VARCHAR' AND name <> '' AND day < DATE '9999-12-31'
                AND coalesce(json_type(v), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(d), 'NULL') IN ('NULL', 'VARCHAR'), false) AS is_valid,
       CASE WHEN is_valid THEN name END AS ticker, CASE WHEN is_valid THEN nullif(label, '') END AS requested_version,
       CASE WHEN is_valid AND endpoint = 'predict' THEN day END AS data_date, data_date + 1 AS prediction_date
FROM cleaned
