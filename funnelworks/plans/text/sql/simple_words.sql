-- The first sense of every word that is not a compound.
SELECT DISTINCT ON (word) * FROM lexicon
WHERE NOT contains(word, '_') AND NOT contains(word, '-')
ORDER BY sense
