-- Every award's title-cased institution, with its place in the dimension's order of preference.
-- uses: silver_awards
WITH titled AS (
  SELECT id, id_bolsa,
    [array_to_string(
       [upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(cell, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')], '')
     FOR cell IN [instituicaoexecutora_sigla, instituicaoexecutora_nome, programa]] AS t
  FROM silver_awards
)
SELECT id, id_bolsa, t[1] AS sigla_instituicao, t[2] AS nome_instituicao, t[3] AS programa,
  row_number() OVER (ORDER BY
    coalesce(t[1], t[2], t[3]) COLLATE en_us DESC NULLS FIRST,
    t[1] COLLATE en_us DESC NULLS FIRST,
    t[2] COLLATE en_us DESC NULLS FIRST,
    t[3] COLLATE en_us DESC NULLS FIRST,
    t DESC) AS preference
FROM titled
