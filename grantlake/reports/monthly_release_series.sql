-- uses: releases
WITH monthly AS (
  SELECT programme, date_trunc('month', day) AS month, count(*) AS awards, sum(amount) AS amount
  FROM releases
  WHERE programme NOTNULL AND day NOTNULL
  GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS shown FROM monthly
)
SELECT programme, strftime(shown, '%Y-%m') AS ano_mes,
  coalesce(sum(awards) FILTER (month = shown), 0)::BIGINT AS awards,
  coalesce(sum(amount) FILTER (month = shown), 0) AS total_amount,
  coalesce(sum(amount) FILTER (month BETWEEN date_trunc('year', shown) AND shown), 0)
    AS year_to_date,
  coalesce(sum(amount) FILTER (month BETWEEN shown - INTERVAL 11 MONTH AND shown), 0) AS trailing_12
FROM (SELECT *, unnest((SELECT list(shown) FROM months)) AS shown FROM monthly)
GROUP BY programme, shown
