WITH counts AS (
  SELECT column_name, value, count(*) AS n, trim(value, E' \t\r\n') = '' AS blank
  FROM award_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
  coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
  coalesce(sum(n) FILTER (blank), 0)::BIGINT AS blank_count,
  count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
  first(value ORDER BY n DESC, value) FILTER (NOT blank) AS top_value,
  coalesce(max(n) FILTER (NOT blank), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE award_records))
LEFT JOIN counts USING (column_name)
GROUP BY column_name
