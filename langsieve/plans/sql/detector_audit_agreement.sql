-- Audit rows counted by the detector's current label and the human verdict.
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
)
SELECT c.lang AS detected,
       lower(regexp_replace(a.verdict, '^\s+|\s+$', '', 'g')) AS verdict,
       count(*)::BIGINT AS n
FROM audit_verdicts a LEFT JOIN cur c USING (doc_id)
GROUP BY 1, 2
