-- Each simple word's message and JSON payload.
-- uses: simple_words
WITH entries AS (
    SELECT word, unnest(translations) AS entry, generate_subscripts(translations, 1) AS place FROM simple_words
),
blocks AS (
    SELECT word, list_position(['Spanish', 'German', 'Hindi', 'Chinese', 'Korean'], entry.lang) AS turn,
           arg_min(concat_ws(' - ', entry.lang, entry.term, entry.gloss), place) AS block
    FROM entries
    WHERE turn > 0 AND entry.term IS NOT NULL AND entry.gloss IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT word, 0, concat_ws(' - ', 'English', word, meaning) FROM simple_words WHERE meaning IS NOT NULL
)
SELECT word, string_agg(block, chr(10) || chr(10) ORDER BY turn) AS message,
       json_object('text', message)::TEXT AS payload
FROM blocks
GROUP BY word
HAVING min(turn) = 0
