-- One row per document with split, host, crawl time (UTC) and text.
SELECT DISTINCT doc_id, split, host, timezone('UTC', crawl_ts) AS crawl_ts, text FROM corpus_docs
