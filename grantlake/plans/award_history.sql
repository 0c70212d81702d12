-- uses: counting_changes
WITH instants AS (
  SELECT DISTINCT ON (id, changed_at) *,
    if(withdrawn, NULL, row(ano, id_bolsa, bolsista, valortotalprevisto, data_disponibilizacao))
      AS content
  FROM counting_changes
  ORDER BY change_id DESC
), turns AS (
  FROM instants
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY changed_at))::INTEGER AS version_no,
  ano, id_bolsa, bolsista, valortotalprevisto, data_disponibilizacao, changed_at AS valid_from,
  (SELECT min(changed_at) FROM turns WHERE id = t.id AND changed_at > t.changed_at) AS valid_to
FROM turns t
WHERE NOT withdrawn
