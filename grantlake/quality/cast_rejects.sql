-- uses: checked_rows
SELECT column_name, raw_value, count(*) AS occurrences, min(_id) AS example_id
FROM (
  SELECT _id, unnest(['ano', 'valortotalprevisto', 'datadisponibilizacao']) AS column_name,
    unnest([ano, valortotalprevisto, datadisponibilizacao]) AS raw_value,
    unnest([bad_year, bad_amount, bad_day]) AS bad
  FROM checked_rows
  WHERE is_record
)
WHERE bad
GROUP BY ALL
