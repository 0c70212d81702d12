-- uses: releases
WITH totals AS (
  SELECT ano, institution, count(*) AS awards, sum(amount) AS total_amount,
    sum(total_amount) OVER (PARTITION BY ano) AS year_total
  FROM releases
  WHERE ano NOTNULL AND institution NOTNULL AND amount NOTNULL
  GROUP BY ano, institution
)
SELECT ano, institution,
  (rank() OVER (PARTITION BY ano ORDER BY total_amount::DECIMAL(30, 2) DESC))::INTEGER AS place,
  awards, total_amount,
  if(year_total::DECIMAL(30, 2) = 0, NULL, total_amount / year_total) AS amount_share
FROM totals
QUALIFY place <= 10
