-- Well-formed awards with normalised categories.
-- uses: checked_rows
SELECT _id AS id, idbolsa AS id_bolsa, year AS ano, amount, day,
  nullif(upper(trim(programa, E' \t\r\n')), '') AS programme,
  nullif(upper(trim(instituicaoexecutora_sigla, E' \t\r\n')), '') AS institution,
  nullif(upper(trim(bolsista, E' \t\r\n')), '') AS holder
FROM checked_rows
WHERE is_record AND well_formed
