-- uses: releases, dim_calendar
SELECT ano, period_label, count(*) AS awards, count(DISTINCT id_bolsa) AS scholarships,
  sum(amount) AS total_amount
FROM (
  SELECT c.ano, id_bolsa, amount,
    unnest(['Ano', semestre, trimestre, bimestre, numero_mes]) AS period_label
  FROM releases
  JOIN dim_calendar c ON data = day
)
GROUP BY ALL
