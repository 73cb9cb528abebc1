-- Task counts per list.
-- uses: todo_replay, task_adds
SELECT list_id,
       (SELECT count(*) FROM todo_replay t WHERE t.list_id = l.list_id AND NOT complete) AS open_tasks,
       (SELECT count(*) FROM todo_replay t WHERE t.list_id = l.list_id AND complete) AS complete_tasks,
       (SELECT count(*) FROM task_adds a
        WHERE a.list_id = l.list_id AND text_length BETWEEN 1 AND 40) AS created_tasks,
       (SELECT count(*) FROM task_adds a
        WHERE a.list_id = l.list_id AND coalesce(text_length, 0) NOT BETWEEN 1 AND 40) AS rejected_adds,
       last_request_id
FROM (SELECT list_id, max(request_id) AS last_request_id FROM todo_requests GROUP BY list_id) l
