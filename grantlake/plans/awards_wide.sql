-- uses: fact_awards, dim_holders, dim_institutions, dim_calendar
SELECT f.*, bolsista, sigla_instituicao, nome_instituicao, programa,
  nome_mes, nome_dia_semana, trimestre, ano_mes
FROM fact_awards f
LEFT JOIN dim_holders USING (id_bolsa)
LEFT JOIN dim_institutions USING (id)
LEFT JOIN dim_calendar ON data = data_disponibilizacao
