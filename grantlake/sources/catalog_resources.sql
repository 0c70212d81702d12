-- uses: catalog_entries
SELECT dataset_id, resource_no, nullif(id, '') AS resource_id,
  coalesce(nullif(name, ''), resource_id, 'recurso') AS name, url, lower(format) AS file_format,
  coalesce(nullif(encoding, ''), 'utf-8') AS encoding, active
FROM catalog_entries
WHERE response_id IN (
  SELECT last(response_id ORDER BY fetched_at, response_id)
  FROM catalog_responses
  GROUP BY dataset_id
)
