-- uses: catalog_resources, latest_payloads
SELECT url, resources, coalesce(attempts, 0) AS attempts, payload_id,
  CASE
    WHEN payload_id IS NULL THEN 'not_fetched'
    WHEN file_format = 'error' THEN 'http_error'
    ELSE 'ok'
  END AS outcome,
  if(outcome = 'ok', octet_length(content), NULL) AS size_bytes,
  if(outcome = 'ok', sha256(content), NULL) AS sha256
FROM (SELECT url, count(*) AS resources FROM catalog_resources WHERE url <> '' GROUP BY url)
LEFT JOIN latest_payloads USING (url)
