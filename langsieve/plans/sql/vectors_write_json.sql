-- One row per stored vector entry (empty vectors give one row of nulls), with the label.
WITH v AS (SELECT DISTINCT vec_id, features, label FROM tfidf_rows WHERE vec_id IS NOT NULL AND features IS NOT NULL)
SELECT vec_id, features.size::INTEGER AS vector_size, e.i::INTEGER AS entry_index, e.x AS entry_value, label
FROM v, LATERAL (SELECT unnest(features.indices) AS i, unnest(features."values") AS x) e
UNION ALL
SELECT vec_id, features.size::INTEGER, NULL::INTEGER, NULL::DOUBLE, label FROM v WHERE len(features.indices) = 0
