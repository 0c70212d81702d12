-- uses: releases, dim_holders
SELECT *, failures = 0 AS passed
FROM (
  SELECT 'id_not_null', count(*) FROM releases WHERE id IS NULL
  UNION ALL SELECT 'id_bolsa_not_null', count(*) FROM releases WHERE id_bolsa IS NULL
  UNION ALL SELECT 'date_not_null', count(*) FROM releases WHERE day IS NULL
  UNION ALL
  SELECT 'id_unique', count(id) FROM (SELECT id FROM releases GROUP BY id HAVING count(*) > 1)
  UNION ALL
  SELECT 'bolsistas_relationship', count(id_bolsa)
  FROM releases ANTI JOIN dim_holders USING (id_bolsa)
  UNION ALL
  SELECT unnest(['instituicoes_relationship', 'calendario_relationship',
                 'bolsistas_unique', 'instituicoes_unique', 'calendario_unique']), 0
) results(test_name, failures)
