-- Per host, the day before which the count of foreign documents is furthest from the host's overall share.
WITH cur AS (
    SELECT doc_id,
           coalesce(lower(regexp_replace(lang, '^\s+|\s+$', '', 'g')), 'unk') AS lang,
           confidence, detector, detected_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY detected_at DESC, label_row_id DESC) AS rn
        FROM doc_langs
        WHERE doc_id IS NOT NULL
    )
    WHERE rn = 1
),
docs AS (
    SELECT DISTINCT d.doc_id, lower(d.host) AS host, timezone('UTC', d.crawl_ts)::DATE AS day, c.lang <> 'tr' AS is_foreign
    FROM corpus_docs d JOIN cur c USING (doc_id)
    WHERE d.host IS NOT NULL AND d.crawl_ts IS NOT NULL
),
days AS (SELECT host, day, count(*) AS docs, count_if(is_foreign) AS hits FROM docs GROUP BY host, day),
sums AS (
    SELECT host, day, sum(docs) OVER h AS n, sum(hits) OVER h AS f,
           sum(docs) OVER (h ORDER BY day) - docs AS m, sum(hits) OVER (h ORDER BY day) - hits AS g
    FROM days WINDOW h AS (PARTITION BY host)
),
ranked AS (
    SELECT *, abs(n * g - f * m) AS d, row_number() OVER (PARTITION BY host ORDER BY abs(n * g - f * m) DESC, day) AS r
    FROM sums WHERE m > 0 AND f > 0 AND f < n
)
SELECT host, n::BIGINT AS n_docs, day AS shift_day, (g / m)::DOUBLE AS share_before, ((f - g) / (n - m))::DOUBLE AS share_after,
       d / sqrt(n::DOUBLE * f * (n - f)) AS statistic, d / sqrt(n::DOUBLE * f * (n - f)) > 1.63 AS shifted
FROM ranked WHERE r = 1
