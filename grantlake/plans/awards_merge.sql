-- uses: silver_awards, counting_changes
WITH winners AS (
  SELECT DISTINCT ON (id) * FROM counting_changes ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM silver_awards ANTI JOIN winners USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, withdrawn) FROM winners WHERE NOT withdrawn
