-- The well-formed changes that name a record, once each.
-- uses: checked_rows
SELECT DISTINCT _id AS id, year AS ano, instituicaoexecutora_sigla, instituicaoexecutora_nome,
  programa, idbolsa AS id_bolsa, bolsista, amount AS valortotalprevisto,
  day AS data_disponibilizacao, change_id, changed_at, received_at,
  coalesce(withdrawn, false) AS withdrawn
FROM checked_rows
WHERE NOT is_record AND well_formed AND _id IS NOT NULL
