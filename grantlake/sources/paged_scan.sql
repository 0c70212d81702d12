-- uses: latest_pages
WITH RECURSIVE walk(resource_id, state, pages, total, next_offset) AS (
  SELECT DISTINCT resource_id, 'reading', 0::BIGINT, NULL::BIGINT, 0::BIGINT FROM latest_pages
  UNION ALL
  SELECT w.resource_id,
    CASE
      WHEN p.accepted IS NULL THEN 'missing'
      WHEN NOT p.accepted THEN 'failed'
      WHEN p.records = 0 OR next_offset + p.records >= coalesce(w.total, p.total) THEN 'complete'
      ELSE 'reading'
    END,
    pages + if(p.accepted, 1, 0), coalesce(w.total, p.total), next_offset + coalesce(p.records, 0)
  FROM walk w
  LEFT JOIN latest_pages p ON p.resource_id = w.resource_id AND page_offset = next_offset
  WHERE state = 'reading'
)
FROM walk WHERE state <> 'reading'
