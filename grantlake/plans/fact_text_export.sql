-- uses: fact_awards
SELECT nullif(id, '') AS id, ano::VARCHAR AS ano, nullif(id_bolsa, '') AS id_bolsa,
  valortotalprevisto::VARCHAR::DECIMAL(18, 2)::VARCHAR AS valortotalprevisto,
  data_disponibilizacao::VARCHAR AS data_disponibilizacao
FROM fact_awards
