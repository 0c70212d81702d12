-- uses: endpoint_fanout, latest_answers
SELECT name, count(*) AS requests, count(records) AS succeeded,
  count(response_id) - succeeded AS failed, requests - succeeded - failed AS unanswered,
  coalesce(sum(records), 0)::BIGINT AS row_count
FROM (SELECT DISTINCT name, path FROM endpoint_fanout WHERE name <> '')
LEFT JOIN latest_answers USING (path)
GROUP BY name
