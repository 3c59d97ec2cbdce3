-- Per lower-cased host: documents, labelled documents, foreign ones and their share.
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
docs AS (SELECT DISTINCT doc_id, lower(host) AS host FROM corpus_docs)
SELECT d.host,
       count(*)::BIGINT AS n_docs,
       count(c.doc_id)::BIGINT AS n_labelled,
       count_if(c.doc_id IS NOT NULL AND c.lang <> 'tr')::BIGINT AS n_foreign,
       CASE WHEN count(c.doc_id) > 0 THEN count_if(c.doc_id IS NOT NULL AND c.lang <> 'tr') / count(c.doc_id) END AS share
FROM docs d LEFT JOIN cur c USING (doc_id)
GROUP BY d.host
