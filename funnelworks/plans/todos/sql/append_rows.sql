-- The valid adds, numbered batch by batch.
-- uses: task_adds
SELECT row_number() OVER (ORDER BY ts >= DATE '2025-01-01', request_id) AS id,
       request_id, list_id, task_text, false AS complete
FROM task_adds
WHERE text_length BETWEEN 1 AND 40
