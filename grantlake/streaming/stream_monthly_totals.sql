-- uses: checked_rows
SELECT strftime(day, '%Y-%m') AS ano_mes,
  nullif(upper(trim(programa, E' \t\r\n')), '') AS programme,
  count(*) AS awards, sum(amount) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (observacao) FROM checked_rows)
WHERE is_record AND well_formed AND day IS NOT NULL
GROUP BY ALL
