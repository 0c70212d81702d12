-- Each URL's latest download, with its format and the number of attempts.
-- uses: payload_format
SELECT DISTINCT ON (url) url, payload_id, file_format, rejected,
  coalesce(content, ''::BLOB) AS content, count(*) OVER (PARTITION BY url) AS attempts
FROM file_payloads
JOIN payload_format USING (payload_id, url)
ORDER BY fetched_at DESC, payload_id DESC
