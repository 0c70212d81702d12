WITH latest AS (
  SELECT DISTINCT ON (path) path, response_id, if(status < 400, try_cast(body AS JSON), NULL) AS doc
  FROM endpoint_responses
  ORDER BY fetched_at DESC, response_id DESC
)
SELECT path, response_id, doc,
  CASE json_type(doc) WHEN 'ARRAY' THEN json_array_length(doc) WHEN 'OBJECT' THEN 1 END AS records
FROM latest
