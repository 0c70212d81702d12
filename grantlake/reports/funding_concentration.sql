-- uses: releases
WITH totals AS (
  SELECT ano, sum(amount) AS total
  FROM releases
  WHERE ano NOTNULL AND id_bolsa NOTNULL AND amount > 0
  GROUP BY ano, id_bolsa
)
SELECT ano, len(totals) AS scholarships, list_sum(totals) AS total_amount,
  list_sum([list_sum([abs(a - b) FOR b IN totals]) FOR a IN totals])
    / (2 * scholarships * total_amount) AS gini,
  list_sum(totals[:(scholarships + 9) // 10]) / total_amount AS top_decile_share
FROM (SELECT ano, list(total ORDER BY total DESC) AS totals FROM totals GROUP BY ano)
