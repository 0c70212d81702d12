-- uses: releases
WITH spans AS (
  SELECT holder, min(day) AS first_day, max(day) AS last_day,
    count(*) OVER (PARTITION BY holder) AS scholarships
  FROM releases
  WHERE day NOTNULL AND trim(id_bolsa, E' \t\r\n') <> '' AND holder NOT IN ('NULL', 'NA')
  GROUP BY holder, id_bolsa
), days AS (
  SELECT holder, scholarships, day, count(*) AS held
  FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day FROM spans)
  GROUP BY ALL
)
SELECT holder, scholarships, max(held) AS peak, first(day ORDER BY held DESC, day) AS peak_date,
  count(*) AS overlap_days
FROM days
WHERE held > 1
GROUP BY ALL
