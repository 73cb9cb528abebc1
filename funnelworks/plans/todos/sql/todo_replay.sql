-- The tasks that no later request removed.
-- uses: task_adds
WITH tasks AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY request_id) AS task_no
    FROM task_adds
    WHERE text_length BETWEEN 1 AND 40
),
marked AS (
    SELECT *, (SELECT min(request_id) FROM todo_requests r
               WHERE r.list_id = t.list_id AND r.task_no = t.task_no AND r.verb = 'complete'
                 AND r.request_id > t.request_id) AS completed_at
    FROM tasks t
)
SELECT list_id, task_no, task_text, completed_at IS NOT NULL AS complete
FROM marked t
WHERE NOT EXISTS (
    FROM todo_requests r
    WHERE r.list_id = t.list_id AND r.request_id > t.request_id
      AND (r.verb = 'delete_all'
           OR r.verb = 'delete' AND r.task_no = t.task_no
           OR r.verb = 'delete_completed' AND r.request_id > t.completed_at)
)
