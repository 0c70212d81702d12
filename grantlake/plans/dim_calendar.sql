-- uses: releases
SELECT data,
  day(data)::INTEGER AS dia,
  strftime(data, '%m') AS numero_mes,
  ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
   'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes,
  year(data)::INTEGER AS ano,
  ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
   'Sábado'][dayofweek(data) + 1] AS nome_dia_semana,
  week(data)::INTEGER AS semana_do_ano,
  format('Bim {}º', (month(data) + 1) // 2) AS bimestre,
  format('Tri {}º', quarter(data)) AS trimestre,
  format('Sem {}º', (month(data) + 5) // 6) AS semestre,
  strftime(data, '%Y-%m-%d') AS data_formatada,
  strftime(data, '%Y-%m') AS ano_mes,
  ano_mes AS chave_ano_mes
FROM (SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INTEGER AS data FROM releases)
