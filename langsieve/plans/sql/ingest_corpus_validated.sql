-- Good rows (doc_id and a non-blank split present), one per document.
SELECT DISTINCT doc_id, split, host, url, timezone('UTC', crawl_ts) AS crawl_ts, text
FROM corpus_docs
WHERE doc_id IS NOT NULL AND split IS NOT NULL AND trim(split) <> ''
