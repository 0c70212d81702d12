-- uses: releases
SELECT id, id_bolsa, programme, ano, amount,
  quantile_disc(amount, 0.5) OVER (PARTITION BY programme, ano) AS median_amount,
  amount / median_amount AS ratio
FROM releases
WHERE programme NOTNULL AND ano NOTNULL AND amount > 0
QUALIFY amount::DECIMAL(20, 2) > 10 * median_amount::DECIMAL(20, 2)
