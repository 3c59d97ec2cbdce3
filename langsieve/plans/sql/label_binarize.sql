-- Each document's language against the most frequent language (ties by code).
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
docs AS (SELECT DISTINCT doc_id FROM corpus_docs),
lab AS (SELECT d.doc_id, coalesce(c.lang, 'unk') AS lang FROM docs d LEFT JOIN cur c USING (doc_id)),
tgt AS (SELECT lang FROM lab GROUP BY lang ORDER BY count(*) DESC, lang ASC LIMIT 1)
SELECT doc_id, lang, CASE WHEN lang = (SELECT lang FROM tgt) THEN 0.0 ELSE 1.0 END::DOUBLE AS label FROM lab
