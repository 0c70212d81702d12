-- uses: checked_rows
WITH rejected AS (
  SELECT *, trim(valortotalprevisto, E' \t\r\n') AS a, trim(datadisponibilizacao, E' \t\r\n') AS d,
    CASE
      WHEN NOT bad_amount THEN amount
      WHEN regexp_full_match(a, '(R\$ *)?-?(\d+|\d{1,3}(\.\d{3})+),\d\d?')
        THEN replace(replace(ltrim(a, 'R$ '), '.', ''), ',', '.')::DOUBLE
      WHEN regexp_full_match(a, 'R\$ *-?\d+(\.\d\d?)?') THEN ltrim(a, 'R$ ')::DOUBLE
    END AS new_amount,
    if(regexp_full_match(d, '\d\d/\d\d/[1-9]\d{3}'), try_strptime(d, '%d/%m/%Y')::DATE, day)
      AS new_day
  FROM checked_rows
  WHERE is_record AND NOT well_formed AND NOT bad_year
)
SELECT _id AS id, year AS ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa,
  idbolsa AS id_bolsa, bolsista, new_amount AS valortotalprevisto, new_day AS data_disponibilizacao,
  concat_ws(',', if(bad_amount, 'valortotalprevisto', NULL),
    if(bad_day, 'datadisponibilizacao', NULL)) AS repaired_columns
FROM rejected
WHERE (NOT bad_amount OR abs(new_amount) < 1e12) AND (NOT bad_day OR new_day IS NOT NULL)
