-- uses: latest_pages
WITH resources AS (
  SELECT resource_id, count(*) FILTER (accepted) AS good_pages,
    count(*) FILTER (NOT accepted) AS bad_pages,
    list_distinct(flatten(list(range(page_offset, page_offset + records)))) AS positions,
    arg_min(total, page_offset) FILTER (total IS NOT NULL) AS total
  FROM latest_pages
  GROUP BY resource_id
)
SELECT resource_id, attempts, good_pages, bad_pages, len(positions) AS covered,
  [p FOR p IN range(len(positions) + 1) IF NOT list_contains(positions, p)][1] AS first_uncovered,
  total
FROM resources
JOIN (SELECT resource_id, count(DISTINCT response_id) AS attempts FROM datastore_pages GROUP BY ALL)
  USING (resource_id)
