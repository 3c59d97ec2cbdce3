-- Labelled corpus as exported: doc_id, text, current language ('unk' when unlabelled).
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
d AS (SELECT DISTINCT doc_id, text FROM corpus_docs)
SELECT d.doc_id, d.text, coalesce(c.lang, 'unk') AS lang
FROM d LEFT JOIN cur c USING (doc_id)
