SELECT _id AS id, count(*) AS row_count,
  count(DISTINCT [ano, instituicaoexecutora_sigla, instituicaoexecutora_nome, programa, idbolsa,
                  bolsista, valortotalprevisto, datadisponibilizacao]) AS versions,
  concat_ws(',',
    if(count(DISTINCT [ano]) > 1, 'ano', NULL),
    if(count(DISTINCT [instituicaoexecutora_sigla]) > 1, 'instituicaoexecutora_sigla', NULL),
    if(count(DISTINCT [instituicaoexecutora_nome]) > 1, 'instituicaoexecutora_nome', NULL),
    if(count(DISTINCT [programa]) > 1, 'programa', NULL),
    if(count(DISTINCT [idbolsa]) > 1, 'idbolsa', NULL),
    if(count(DISTINCT [bolsista]) > 1, 'bolsista', NULL),
    if(count(DISTINCT [valortotalprevisto]) > 1, 'valortotalprevisto', NULL),
    if(count(DISTINCT [datadisponibilizacao]) > 1, 'datadisponibilizacao', NULL)
  ) AS differing_columns
FROM award_records
WHERE _id IS NOT NULL
GROUP BY _id
HAVING row_count > 1
