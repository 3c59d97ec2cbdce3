-- Documents that differ between the clean corpus of 1 March and of 1 May 2022.
WITH dates(t, until) AS (
    VALUES (1, TIMESTAMPTZ '2022-03-01 00:00:00+00'), (2, TIMESTAMPTZ '2022-05-01 00:00:00+00')
),
versions AS (
    SELECT DISTINCT doc_id, text, crawl_ts AS ts, NULL::BIGINT AS msg_id FROM corpus_docs
    UNION ALL
    SELECT DISTINCT doc_id, text, event_ts AS ts, msg_id FROM incoming_docs WHERE event_ts IS NOT NULL
),
newest AS (
    SELECT t, doc_id, text
    FROM versions JOIN dates ON ts IS NULL OR ts <= until
    WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t, doc_id ORDER BY ts DESC NULLS LAST, msg_id DESC NULLS LAST, text DESC NULLS LAST) = 1
),
label AS (
    SELECT t, doc_id, lower(trim(lang, E' \t\r\n')) AS lang
    FROM doc_langs JOIN dates ON detected_at <= until
    QUALIFY row_number() OVER (PARTITION BY t, doc_id ORDER BY detected_at DESC, label_row_id DESC NULLS LAST, lang DESC NULLS LAST) = 1
),
clean AS (
    SELECT newest.* FROM newest LEFT JOIN label USING (t, doc_id)
    WHERE label.doc_id IS NULL OR coalesce(label.lang = 'tr', false)
),
a AS (SELECT doc_id, text, 1 AS here FROM clean WHERE t = 1),
b AS (SELECT doc_id, text, 1 AS here FROM clean WHERE t = 2)
SELECT doc_id, CASE WHEN a.here IS NULL THEN 'added' WHEN b.here IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL JOIN b USING (doc_id)
WHERE a.here IS NULL OR b.here IS NULL OR a.text IS DISTINCT FROM b.text
