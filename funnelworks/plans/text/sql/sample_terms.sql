-- The 100 simple words with the smallest seeded hash.
-- uses: simple_words
SELECT word, (row_number() OVER (ORDER BY md5('42:' || word), word))::INT AS draw_rank, meaning
FROM simple_words
QUALIFY draw_rank <= 100
