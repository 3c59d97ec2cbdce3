-- Documents kept: no label row, or a current label equal to the target 'tr'.
WITH cur AS (
    SELECT doc_id,
           coalesce(lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')), 'unk') AS lang,
           confidence, detector, detected_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY detected_at DESC, label_row_id DESC) AS rn
        FROM doc_langs
        WHERE doc_id IS NOT NULL
    )
    WHERE rn = 1
),
d AS (SELECT DISTINCT doc_id, split, text FROM corpus_docs)
SELECT d.doc_id, d.split, d.text
FROM d LEFT JOIN cur c USING (doc_id)
WHERE c.doc_id IS NULL OR c.lang = 'tr'
