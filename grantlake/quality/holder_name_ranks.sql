-- uses: silver_awards
SELECT id_bolsa,
  row_number() OVER (PARTITION BY id_bolsa ORDER BY bolsista COLLATE en_us, encode(bolsista)) AS rn,
  bolsista
FROM silver_awards
WHERE id_bolsa IS NOT NULL AND length(bolsista) > 0
