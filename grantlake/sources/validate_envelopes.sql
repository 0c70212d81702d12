-- uses: opened_responses
SELECT source, response_id, coalesce(dataset_id, resource_id) AS subject_id, verdict
FROM opened_responses
