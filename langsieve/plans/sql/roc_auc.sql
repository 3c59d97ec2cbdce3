-- Balanced accuracy of detector labels against audit verdicts (foreign is positive).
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
s AS (
    SELECT count(*) AS n,
           count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 1) AS pos,
           count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 0) AS neg
    FROM pairs
)
SELECT n::BIGINT AS n_pairs,
       CASE WHEN pos > 0 AND neg > 0 THEN (tp / pos + tn / neg) / 2 END AS auc
FROM s
