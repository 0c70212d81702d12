-- uses: releases
SELECT id_bolsa, count(*) AS awards, count(DISTINCT holder) AS holders, min(day) AS first_date,
  max(day) AS last_date, nullif(max(gap), 0)::INTEGER AS longest_gap_days,
  sum(amount) AS total_amount, median(amount) AS median_amount
FROM (SELECT *, day - lag(day) OVER (PARTITION BY id_bolsa ORDER BY day) AS gap FROM releases)
WHERE id_bolsa IS NOT NULL
GROUP BY id_bolsa
