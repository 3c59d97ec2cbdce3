-- Documents whose detector runs gave two or more distinct codes, with the first and last code.
WITH n AS (
    SELECT DISTINCT doc_id, label_row_id, detected_at,
           coalesce(lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')), 'unk') AS code
    FROM doc_langs
),
g AS (
    SELECT doc_id, count(DISTINCT detected_at)::BIGINT AS n_runs
    FROM n GROUP BY doc_id HAVING count(DISTINCT code) >= 2
),
f AS (
    SELECT doc_id, code AS first_lang FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY detected_at ASC, label_row_id DESC) AS r FROM n
    ) WHERE r = 1
),
l AS (
    SELECT doc_id, code AS last_lang FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY detected_at DESC, label_row_id DESC) AS r FROM n
    ) WHERE r = 1
)
SELECT g.doc_id, g.n_runs, f.first_lang, l.last_lang
FROM g JOIN f USING (doc_id) JOIN l USING (doc_id)
