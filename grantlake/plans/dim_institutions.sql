-- uses: ranked_institutions
SELECT DISTINCT ON (id) id, sigla_instituicao, nome_instituicao, programa
FROM ranked_institutions
WHERE id IS NOT NULL
ORDER BY preference
