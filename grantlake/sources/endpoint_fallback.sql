-- uses: latest_payloads
WITH working AS (FROM latest_payloads WHERE NOT rejected AND url <> '')
SELECT source_id, name,
  CASE WHEN p.url NOTNULL THEN 'primary' WHEN f.url NOTNULL THEN 'fallback' ELSE 'none' END
    AS origin,
  coalesce(p.url, f.url) AS location, coalesce(p.payload_id, f.payload_id) AS payload_id,
  octet_length(coalesce(p.content, f.content)) AS size_bytes
FROM endpoint_sources
LEFT JOIN working p ON p.url = list_url
LEFT JOIN working f ON f.url = fallback_path
