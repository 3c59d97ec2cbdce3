-- Every stored corpus row, as stored.
SELECT doc_id, split, text FROM corpus_docs
