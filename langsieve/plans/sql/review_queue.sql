-- The 500 unreviewed documents whose review lowers the variance of the estimated foreign share most.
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
docs AS (
    SELECT d.doc_id, coalesce(c.lang, 'unk') AS lang
    FROM (SELECT DISTINCT doc_id FROM corpus_docs WHERE doc_id IS NOT NULL) d LEFT JOIN cur c USING (doc_id)
),
verdicts AS (
    SELECT doc_id, min(v) AS low, max(v) AS high
    FROM (SELECT doc_id, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS v FROM audit_verdicts)
    GROUP BY doc_id
),
strata AS (
    SELECT lang, count(*)::DOUBLE AS docs,
           count(*) FILTER (low = high AND low NOT IN ('mixed', 'unclear'))::DOUBLE AS n,
           count(*) FILTER (low = high AND low NOT IN ('mixed', 'unclear', 'tr'))::DOUBLE AS f
    FROM docs LEFT JOIN verdicts USING (doc_id)
    GROUP BY lang
),
candidates AS (
    SELECT doc_id, lang, row_number() OVER (PARTITION BY lang ORDER BY md5('audit:0:' || doc_id)) AS k
    FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM audit_verdicts WHERE doc_id IS NOT NULL)
)
SELECT doc_id, lang
FROM candidates JOIN strata USING (lang)
ORDER BY docs * docs * (f + 1) * (n - f + 1) / ((n + 2) * (n + 2) * (n + k + 1) * (n + k + 2)) DESC, lang
LIMIT 500
