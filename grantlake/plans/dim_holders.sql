-- uses: holder_name_ranks
SELECT id_bolsa, bolsista FROM holder_name_ranks WHERE rn = 1
