-- uses: catalog_resources
SELECT dataset_id, resource_no, slug, slug NOT LIKE '%datapackage%' AS tabular,
  row_number() OVER (PARTITION BY dataset_id, slug ORDER BY resource_no DESC) > 1 AS shadowed
FROM (
  SELECT *, regexp_extract_all(lower(name), '[a-z0-9_]+') AS words,
    if(words = [], 'recurso', array_to_string(words, '-')) AS slug
  FROM catalog_resources
)
