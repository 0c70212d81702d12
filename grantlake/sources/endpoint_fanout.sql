WITH requests AS (
  SELECT endpoint_id, name, path, if(per_uf, coalesce(m.uf, s.uf), NULL) AS uf, municipio,
    unnest(if(per_rede, ['municipal', 'estadual', 'federal', 'publica'], [NULL])) AS rede
  FROM endpoint_templates
  LEFT JOIN municipalities m ON per_municipio
  LEFT JOIN federal_states s ON per_uf AND per_municipio IS NOT TRUE
  WHERE path IS NOT NULL
), filled AS (
  SELECT endpoint_id, name, uf, municipio, rede,
    replace(replace(replace(path,
      '{uf}', coalesce(uf, '{uf}')),
      '{municipio}', coalesce(municipio, '{municipio}')),
      '{rede}', coalesce(rede, '{rede}')) AS path
  FROM requests
)
SELECT *, contains(path, '{') AS unresolved FROM filled
