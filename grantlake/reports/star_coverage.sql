-- uses: releases, dim_holders
SELECT ano, count(*) AS awards, sum(amount) AS total_amount, count(bolsista) AS with_holder,
  count(id) AS with_institution, count(day) AS with_day
FROM releases
LEFT JOIN dim_holders USING (id_bolsa)
GROUP BY ano
