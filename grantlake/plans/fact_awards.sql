-- uses: silver_awards
SELECT id, ano, id_bolsa, valortotalprevisto, data_disponibilizacao FROM silver_awards
