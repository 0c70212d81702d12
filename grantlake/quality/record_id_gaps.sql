WITH numbers AS (
  SELECT DISTINCT
    try_cast(regexp_extract(trim(_id, E' \t\r\n'), '^(\d{1,18})(\.0+)?$', 1) AS BIGINT) AS n
  FROM award_records
)
SELECT lag(n) OVER (ORDER BY n) + 1 AS gap_start, n - 1 AS gap_end, n - gap_start AS gap_size
FROM numbers
QUALIFY gap_size > 0
