-- uses: opened_responses, catalog_entries
WITH crawls AS (
  SELECT response_id, dataset_id,
    lag(response_id) OVER (PARTITION BY dataset_id ORDER BY fetched_at, response_id) AS previous_id
  FROM opened_responses
  WHERE source = 'catalog' AND verdict = 'accepted'
  QUALIFY previous_id IS NOT NULL
), entries AS (
  SELECT DISTINCT ON (response_id, id) response_id AS listed_in,
    id, name, url, format, encoding, active
  FROM catalog_entries
  WHERE id <> ''
  ORDER BY resource_no DESC
)
SELECT response_id, dataset_id, id AS resource_id,
  CASE WHEN a.name ISNULL THEN 'added' WHEN b.name ISNULL THEN 'removed' ELSE 'changed' END
    AS change_type,
  nullif(concat_ws(',',
    if(a.active <> b.active, 'datastore_active', NULL),
    if(a.encoding <> b.encoding, 'encoding', NULL),
    if(a.format <> b.format, 'format', NULL),
    if(a.name <> b.name, 'name', NULL),
    if(a.url <> b.url, 'url', NULL)), '') AS changed_fields
FROM (FROM crawls JOIN entries ON listed_in = previous_id) a
FULL JOIN (FROM crawls JOIN entries ON listed_in = response_id) b
  USING (response_id, dataset_id, id)
WHERE change_type <> 'changed' OR changed_fields IS NOT NULL
