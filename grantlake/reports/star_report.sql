-- uses: awards_wide
SELECT year(data_disponibilizacao)::INTEGER AS ano, trimestre, programa, count(*) AS awards,
  count(DISTINCT bolsista) AS holders, sum(valortotalprevisto) AS total_amount
FROM awards_wide
GROUP BY ALL
