-- Character 1-3-gram counts per language from the sample text, with add-one smoothed
-- log-probabilities ln((occurrences + 1) / (T + V)).
WITH prep AS (
    SELECT lang,
           regexp_replace(lower(replace(substring(text, 1, 2000), 'İ', 'i' || chr(775))), '[^\p{L}]+', ' ', 'g') AS s
    FROM lang_samples
),
grams AS (
    SELECT lang, substring(s, i, n) AS gram, n
    FROM prep, range(1, 4) r(n), LATERAL range(1, length(s) - n + 2) q(i)
),
occ AS (
    SELECT lang, gram, n, count(*) AS occurrences FROM grams WHERE trim(gram) <> '' GROUP BY lang, gram, n
),
t AS (SELECT lang, n, sum(occurrences) AS t FROM occ GROUP BY lang, n),
v AS (SELECT n, count(DISTINCT gram) AS v FROM occ GROUP BY n)
SELECT occ.lang, occ.gram, occ.n::INTEGER AS n, occ.occurrences::BIGINT AS occurrences,
       ln((occ.occurrences + 1) / (t.t + v.v)) AS log_prob
FROM occ JOIN t USING (lang, n) JOIN v USING (n)
