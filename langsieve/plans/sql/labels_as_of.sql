-- Per message, the newest label of its document that was not detected later than the page was crawled.
WITH msgs AS (
    SELECT msg_id, doc_id, event_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_ts, doc_id, event_ts NULLS FIRST) AS r
        FROM incoming_docs
    )
    WHERE r = 1
),
matches AS (
    SELECT m.msg_id, d.lang, d.confidence, d.detected_at,
           row_number() OVER (PARTITION BY m.msg_id ORDER BY d.detected_at DESC, d.label_row_id DESC) AS r
    FROM msgs m JOIN doc_langs d ON d.doc_id = m.doc_id AND d.detected_at <= m.event_ts
)
SELECT m.msg_id, m.doc_id, m.event_ts,
       CASE WHEN x.msg_id IS NOT NULL
            THEN coalesce(lower(regexp_replace(x.lang, '^\s+|\s+$', '', 'g')), 'unk') END AS lang,
       x.confidence, x.detected_at
FROM msgs m LEFT JOIN matches x ON x.msg_id = m.msg_id AND x.r = 1
