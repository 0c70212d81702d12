-- uses: latest_payloads
SELECT url, min(url) OVER alike AS canonical_url, count(*) OVER alike AS copies,
  octet_length(content) AS size_bytes
FROM latest_payloads
WHERE NOT rejected AND size_bytes > 0
WINDOW alike AS (PARTITION BY content)
QUALIFY copies > 1
