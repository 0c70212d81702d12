-- uses: dim_holders
SELECT id_bolsa, bolsista FROM dim_holders
