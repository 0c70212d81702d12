SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start,
  count(*) AS requests, count(*) FILTER (coalesce(status, 400) >= 400) AS errors,
  errors / requests AS error_rate, requests >= 20 AND 4 * errors >= requests AS outage
FROM (SELECT *, unnest(range(4)) AS back FROM endpoint_responses)
GROUP BY window_start
