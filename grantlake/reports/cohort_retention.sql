-- uses: releases
WITH scholarships AS (
  SELECT date_trunc('quarter', min(day))::DATE AS cohort, max(max(day)) OVER () AS last_day,
    list(DISTINCT date_trunc('quarter', day)::TIMESTAMP) AS quarters
  FROM releases
  WHERE day NOTNULL AND id_bolsa NOTNULL
  GROUP BY id_bolsa
)
SELECT cohort, quarters_since, count(*) AS cohort_size,
  count(*) FILTER (list_contains(quarters, cohort + to_months(3 * quarters_since))) AS active,
  active / cohort_size AS retention
FROM (
  SELECT *, unnest(range(date_diff('quarter', cohort, last_day) + 1))::INTEGER AS quarters_since
  FROM scholarships
)
GROUP BY cohort, quarters_since
