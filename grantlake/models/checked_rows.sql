-- Award records and changes side by side, with their typed cells and which of those fail.
WITH cells AS (
  SELECT *,
    trim(ano, E' \t\r\n') AS y,
    trim(valortotalprevisto, E' \t\r\n') AS a,
    trim(datadisponibilizacao, E' \t\r\n') AS d
  FROM (FROM award_records UNION ALL BY NAME FROM award_changes)
), typed AS (
  SELECT *,
    if(regexp_full_match(y, '[+-]?[0-9]{1,9}(\.0+)?'), try_cast(y AS INTEGER), NULL) AS year,
    if(regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       AND abs(try_cast(a AS DOUBLE)) < 1e12, try_cast(a AS DOUBLE), NULL) AS amount,
    if(regexp_full_match(d, '[1-9]\d{3}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?'),
       try_cast(d[:10] AS DATE), NULL) AS day
  FROM cells
)
SELECT * EXCLUDE (y, a, d),
  year IS NULL AND lower(coalesce(y, '')) NOT IN ('', 'null') AS bad_year,
  amount IS NULL AND lower(coalesce(a, '')) NOT IN ('', 'null') AS bad_amount,
  day IS NULL AND lower(coalesce(d, '')) NOT IN ('', 'null') AS bad_day,
  NOT (bad_year OR bad_amount OR bad_day) AS well_formed,
  change_id IS NULL AS is_record
FROM typed
