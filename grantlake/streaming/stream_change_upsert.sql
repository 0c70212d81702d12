-- uses: counting_changes
SELECT id, ano, id_bolsa, valortotalprevisto, data_disponibilizacao, change_id, changed_at
FROM counting_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
  AND NOT withdrawn
