-- Audited pairs by true and predicted class, all four cells present.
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
pairs AS (
    SELECT CASE WHEN v = 'tr' THEN 0.0 ELSE 1.0 END AS label,
           CASE WHEN c.lang = 'tr' THEN 0.0 ELSE 1.0 END AS prediction
    FROM (SELECT doc_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS v FROM audit_verdicts) a
    JOIN cur c USING (doc_id)
    WHERE v NOT IN ('mixed', 'unclear')
),
cells AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) t(label, prediction))
SELECT c.label::DOUBLE AS label, c.prediction::DOUBLE AS prediction, count(p.label)::BIGINT AS n
FROM cells c LEFT JOIN pairs p ON p.label = c.label AND p.prediction = c.prediction
GROUP BY 1, 2
