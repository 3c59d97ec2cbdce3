-- Detector label and a target-alphabet letter rule combined: foreign only when both say foreign.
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
d AS (SELECT DISTINCT doc_id, text FROM corpus_docs),
p AS (
    SELECT d.doc_id,
           CASE WHEN c.lang = 'tr' THEN 0.0 ELSE 1.0 END AS prediction1,
           CASE WHEN regexp_matches(lower(coalesce(d.text, '')), '[ışç]') THEN 0.0 ELSE 1.0 END AS prediction2
    FROM d JOIN cur c USING (doc_id)
)
SELECT doc_id, prediction1, prediction2, (CASE WHEN prediction1 = 1.0 AND prediction2 = 1.0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS prediction FROM p
