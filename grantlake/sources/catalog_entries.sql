-- The resources of all accepted catalog responses, with empty text for absent fields.
-- uses: opened_responses
WITH entries AS (
  SELECT response_id, dataset_id, unnest(list) AS entry, generate_subscripts(list, 1) AS number
  FROM (
    SELECT *, doc -> '$.result.resources[*]' AS list
    FROM opened_responses
    WHERE source = 'catalog' AND verdict = 'accepted'
  )
), texts AS (
  SELECT *,
    [if(json_type(json_extract(entry, field)) = 'VARCHAR', json_extract_string(entry, field), '')
     FOR field IN ['id', 'name', 'url', 'format', 'encoding']] AS t
  FROM entries
)
SELECT response_id, dataset_id, number::INTEGER AS resource_no,
  t[1] AS id, t[2] AS name, t[3] AS url, t[4] AS format, t[5] AS encoding,
  (entry -> 'datastore_active')::VARCHAR IS NOT DISTINCT FROM 'true' AS active
FROM texts
