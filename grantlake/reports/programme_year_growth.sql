-- uses: releases
WITH years AS (
  SELECT programme, ano, coalesce(sum(amount), 0) AS total_amount,
    list_distinct(list(id_bolsa)) AS ids
  FROM releases
  WHERE programme NOTNULL AND ano NOTNULL
  GROUP BY ALL
)
SELECT y.programme, y.ano, y.total_amount, len(y.ids) AS scholarships,
  coalesce(len(list_intersect(y.ids, p.ids)), 0) AS carried_over, p.total_amount AS previous_amount,
  if(previous_amount >= 0.01, y.total_amount / previous_amount, NULL) AS growth_factor
FROM years y
LEFT JOIN years p ON p.programme = y.programme AND p.ano = y.ano - 1
