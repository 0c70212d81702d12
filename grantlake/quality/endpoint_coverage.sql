-- uses: endpoint_fanout, latest_answers
SELECT uf, rede, count(*) AS requests, count(*) FILTER (unresolved) AS unresolved,
  count(*) - count(response_id) AS unanswered, count(response_id) - count(records) AS errors,
  count(records) / count(*) AS coverage
FROM (SELECT DISTINCT uf, rede, path, unresolved FROM endpoint_fanout)
LEFT JOIN latest_answers USING (path)
GROUP BY uf, rede
