-- Token list per document: lower-cased, split at white space, trailing empty tokens dropped.
WITH docs AS (SELECT DISTINCT doc_id, text FROM corpus_docs WHERE doc_id IS NOT NULL),
low AS (SELECT doc_id, lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))) AS low FROM docs),
words AS (
    SELECT doc_id,
           CASE WHEN low <> '' AND regexp_replace(low, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(low, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END AS words
    FROM low
)
SELECT doc_id, words FROM words
