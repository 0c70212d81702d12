-- uses: ranked_institutions
SELECT id_bolsa,
  first(sigla_instituicao ORDER BY preference) AS sigla_instituicao,
  first(nome_instituicao ORDER BY preference) AS nome_instituicao,
  first(programa ORDER BY preference) AS programa,
  count(DISTINCT [sigla_instituicao, nome_instituicao, programa]) AS variants
FROM ranked_institutions
WHERE id_bolsa IS NOT NULL
GROUP BY id_bolsa
