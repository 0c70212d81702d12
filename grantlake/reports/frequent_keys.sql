SELECT column_name, key_value, count(*) AS estimated_count
FROM award_records
UNPIVOT (key_value FOR column_name IN (idbolsa, instituicaoexecutora_sigla, bolsista))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM award_records)
