-- Vectors with non-null features and label, once per id, with the binary label.
SELECT vec_id, label AS raw_label, CASE WHEN label = 0.0 THEN 0.0 ELSE 1.0 END AS label,
       len(features.indices)::INTEGER AS n_entries
FROM (SELECT DISTINCT vec_id, features, label FROM tfidf_rows WHERE vec_id IS NOT NULL)
WHERE features IS NOT NULL AND label IS NOT NULL
