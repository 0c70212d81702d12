-- uses: releases, counting_changes
WITH span AS (
  SELECT generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY)::DATE[]
  FROM counting_changes
), winners AS (
  SELECT DISTINCT ON (known_on, id) *
  FROM (SELECT *, unnest((FROM span)) AS known_on FROM counting_changes)
  WHERE received_at::DATE <= known_on
  ORDER BY changed_at DESC, change_id DESC
), states AS (
  SELECT known_on, ano, amount
  FROM (SELECT *, unnest((FROM span)) AS known_on FROM releases)
  ANTI JOIN winners USING (known_on, id)
  UNION ALL
  SELECT known_on, ano, valortotalprevisto FROM winners WHERE NOT withdrawn
)
SELECT known_on, ano, count(*) AS awards, coalesce(sum(amount), 0) AS total_amount
FROM states
WHERE ano IS NOT NULL
GROUP BY ALL
