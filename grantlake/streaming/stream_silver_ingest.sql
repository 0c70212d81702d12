-- uses: checked_rows
SELECT if(well_formed, 'silver', 'quarantine') AS destination, year AS ano, count(*) AS row_count,
  sum(amount) FILTER (well_formed) AS total_amount
FROM checked_rows
WHERE is_record
GROUP BY well_formed, year
