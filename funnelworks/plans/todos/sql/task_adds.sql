-- Each add request once, with the length of its trimmed text and its number of copies.
SELECT request_id, list_id, ts, task_text,
       length(trim(task_text, ' ' || chr(9) || chr(10) || chr(13))) AS text_length, count(*) AS copies
FROM todo_requests
WHERE verb = 'add'
GROUP BY ALL
