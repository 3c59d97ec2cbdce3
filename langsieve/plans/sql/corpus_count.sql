-- Stored rows and distinct documents.
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT doc_id)::BIGINT AS n_docs FROM corpus_docs
