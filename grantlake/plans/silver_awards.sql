-- uses: checked_rows
SELECT _id AS id, year AS ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa,
  idbolsa AS id_bolsa, bolsista, amount AS valortotalprevisto, day AS data_disponibilizacao
FROM checked_rows
WHERE is_record AND well_formed
