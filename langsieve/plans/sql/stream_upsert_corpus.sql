-- Newest version per document over the corpus (crawl time, null oldest) and dated stream rows;
-- at equal times a stream row beats a corpus row and the larger msg_id wins.
WITH base AS (
    SELECT DISTINCT doc_id, host, text, crawl_ts AS version_ts, 0 AS from_stream, NULL::BIGINT AS msg_id FROM corpus_docs
),
inc AS (
    SELECT DISTINCT doc_id, host, text, event_ts AS version_ts, 1 AS from_stream, msg_id FROM incoming_docs
    WHERE event_ts IS NOT NULL
),
versions AS (SELECT * FROM base UNION ALL SELECT * FROM inc)
SELECT doc_id, host, text, timezone('UTC', version_ts) AS version_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version_ts DESC NULLS LAST, from_stream DESC, msg_id DESC NULLS LAST, host DESC, text DESC
    ) AS r
    FROM versions
)
WHERE r = 1
