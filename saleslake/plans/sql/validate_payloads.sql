-- A response is valid when the call succeeded and the body is one non-empty JSON array.
WITH p AS (
  SELECT payload_id, url, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN CAST(json_array_length(body) AS INTEGER) END AS n
  FROM api_payloads
)
SELECT payload_id, url,
       coalesce(status = 200 AND n > 0, false) AS valid,
       CASE WHEN coalesce(status = 200 AND n > 0, false) THEN n END AS elements
FROM p
