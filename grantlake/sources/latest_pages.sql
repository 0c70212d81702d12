-- The latest response at each offset, with its number of records and its total.
-- uses: opened_responses
SELECT DISTINCT ON (resource_id, page_offset) resource_id, page_offset,
  verdict = 'accepted' AS accepted,
  if(accepted, coalesce(json_array_length(doc, '$.result.records'), 0), 0)::BIGINT AS records,
  if(accepted AND json_type(doc, '$.result.total') IN ('BIGINT', 'UBIGINT'),
     try_cast(doc ->> '$.result.total' AS BIGINT), NULL) AS total
FROM opened_responses
WHERE source = 'page'
ORDER BY fetched_at DESC, response_id DESC
