-- The add requests that break a rule.
-- uses: task_adds
SELECT request_id, list_id, copies,
       concat_ws(',', if(copies > 1, 'duplicate_key', NULL), if(task_text IS NULL, 'null_text', NULL),
                 if(text_length = 0, 'blank_text', NULL), if(text_length > 40, 'too_long', NULL)) AS violations
FROM task_adds
WHERE violations <> ''
