-- Languages numbered from 0 by falling document count, ties by code.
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
cnt AS (
    SELECT coalesce(c.lang, 'unk') AS lang, count(*)::BIGINT AS n_docs
    FROM docs d LEFT JOIN cur c USING (doc_id) GROUP BY 1
)
SELECT lang, n_docs, (row_number() OVER (ORDER BY n_docs DESC, lang ASC) - 1)::DOUBLE AS label FROM cnt
