-- Every foreign training row plus the down-sampled target training rows.
WITH v AS (
    SELECT DISTINCT vec_id, features, label FROM tfidf_rows WHERE vec_id IS NOT NULL
),
valid AS (
    SELECT vec_id, label AS raw_label, CASE WHEN label = 0.0 THEN 0.0 ELSE 1.0 END AS label,
           len(features.indices)::INTEGER AS n_entries,
           ('0x' || substr(md5('split:0:' || vec_id::VARCHAR), 1, 8))::UBIGINT % 10000 >= 8000 AS test
    FROM v
    WHERE features IS NOT NULL AND features.type = 0 AND features.size = 262144
      AND len(features.indices) = len(features.values)
      AND list_sort(list_distinct(features.indices)) = features.indices
      AND list_count(features.indices) = len(features.indices)
      AND (len(features.indices) = 0 OR (features.indices[1] >= 0 AND features.indices[-1] < features.size))
      AND coalesce(list_bool_and(list_transform(features.values, lambda x: x IS NOT NULL AND isfinite(x))), true)
      AND label IS NOT NULL AND isfinite(label) AND label >= 0 AND label = floor(label)
),
tr AS (SELECT * FROM valid WHERE NOT test),
r AS (SELECT least(1.0, count_if(label = 1.0) / count_if(label = 0.0)) AS rate FROM tr)
SELECT vec_id, label FROM tr, r
WHERE label = 1.0
   OR rate >= 1.0
   OR ('0x' || substr(md5('downsample:0:' || vec_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < rate
