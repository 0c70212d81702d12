-- uses: silver_awards, dim_calendar
WITH loaded AS (
  SELECT valortotalprevisto AS amount,
    if(lower(trim(COLUMNS('^(id|id_bolsa|bolsista)$'), E' \t\r\n')) IN ('', 'null'),
       NULL, COLUMNS('^(id|id_bolsa|bolsista)$')) AS "\0"
  FROM silver_awards
)
SELECT 'bronze' AS relation, 'bronze' AS layer, count(*) AS row_count, NULL::DOUBLE AS total_amount
FROM award_records
UNION ALL SELECT 'raw', 'raw', count(*), NULL FROM award_records
UNION ALL SELECT 'silver', 'silver', count(*), sum(amount) FROM loaded
UNION ALL SELECT 'fato_bolsa', 'gold', count(*), sum(amount) FROM loaded
UNION ALL
SELECT 'bolsistas', 'gold', count(DISTINCT id_bolsa), NULL FROM loaded WHERE bolsista NOTNULL
UNION ALL SELECT 'instituicoes', 'gold', count(DISTINCT id), NULL FROM loaded
UNION ALL SELECT 'calendario', 'gold', count(*), NULL FROM dim_calendar
