-- Every rejected response with the first reason it failed validation.
WITH p AS (
  SELECT payload_id, url, fetched_at, status, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM api_payloads
), r AS (
  SELECT payload_id, url, fetched_at, status,
         CASE WHEN status <> 200 THEN 'http_status'
              WHEN body IS NULL OR body = '' THEN 'no_body'
              WHEN kind IS NULL THEN 'not_json'
              WHEN kind <> 'ARRAY' THEN 'not_array'
              WHEN n = 0 THEN 'empty_array' END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
