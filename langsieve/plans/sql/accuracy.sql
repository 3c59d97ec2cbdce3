-- Share of audited pairs where the detector's class equals the verdict's class.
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
)
SELECT count(*)::BIGINT AS n_pairs, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs
