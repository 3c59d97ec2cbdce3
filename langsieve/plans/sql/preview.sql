-- The ten smallest vec_ids, invalid rows included, with stored label and entry count.
SELECT vec_id, label, len(features.indices)::INTEGER AS n_entries
FROM (SELECT DISTINCT vec_id, features, label FROM tfidf_rows WHERE vec_id IS NOT NULL)
ORDER BY vec_id
LIMIT 10
