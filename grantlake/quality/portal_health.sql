-- uses: payload_format
WITH downloads AS (FROM file_payloads JOIN payload_format USING (payload_id, url))
SELECT lower(regexp_extract(url, '//([^/:?#]*)', 1)) AS host, fetched_at::DATE AS fetch_date,
  count(*) AS requests, count(DISTINCT url) AS urls,
  count(*) FILTER (file_format = 'error') AS errors,
  count(*) FILTER (file_format = 'html') AS html_pages,
  coalesce(sum(octet_length(content)) FILTER (NOT rejected), 0)::BIGINT AS usable_bytes,
  count(*) FILTER (file_format = 'error' AND EXISTS (
    FROM downloads later
    WHERE later.url = d.url AND NOT later.rejected AND later.fetched_at > d.fetched_at
  )) AS recovered
FROM downloads d
WHERE url ILIKE 'http://%' OR url ILIKE 'https://%'
GROUP BY host, fetch_date
