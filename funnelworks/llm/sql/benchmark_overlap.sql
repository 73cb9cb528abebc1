-- uses: lowered_documents
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), items AS (
    SELECT item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest([words[at_word:at_word + size - 1] FOR at_word IN range(1, len(words) - size + 2)]) AS passage
    FROM items
), passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([words[at_word:at_word + size - 1] FOR at_word IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word FROM passages JOIN windows USING (passage)
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
