-- Documents per current detector language, how many have an audit verdict, and their share.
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
lab AS (SELECT d.doc_id, coalesce(c.lang, 'unk') AS lang FROM docs d LEFT JOIN cur c USING (doc_id))
SELECT lang, count(*)::BIGINT AS n_docs, count(a.doc_id)::BIGINT AS n_audited, count(a.doc_id) / count(*) AS share
FROM lab LEFT JOIN (SELECT DISTINCT doc_id FROM audit_verdicts) a USING (doc_id)
GROUP BY lang
