-- Catalog and page responses, once each, with their parsed body and verdict.
SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc,
  CASE
    WHEN coalesce(status, 400) >= 400 THEN 'http_error'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN (doc -> 'success')::VARCHAR IS DISTINCT FROM 'true' THEN 'not_success'
    WHEN json_type(doc -> 'result') IS DISTINCT FROM 'OBJECT' THEN 'no_result'
    ELSE 'accepted'
  END AS verdict
FROM (
  SELECT 'catalog' AS source, * FROM catalog_responses
  UNION BY NAME
  SELECT 'page' AS source, * FROM datastore_pages
)
