SELECT payload_id, url,
  CASE
    WHEN coalesce(status, 400) >= 400 THEN 'error'
    WHEN content_type ILIKE '%text/html%' THEN 'html'
    WHEN content_type ILIKE '%json%' OR url LIKE '%.json' THEN 'json'
    ELSE 'csv'
  END AS file_format,
  file_format IN ('error', 'html') AS rejected
FROM file_payloads
