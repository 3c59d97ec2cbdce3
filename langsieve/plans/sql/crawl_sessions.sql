-- Bursts per host of the on-time messages, parted by more than an hour without one, and the
-- messages among them whose detected language is not 'tr'.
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
v AS (SELECT n, count(DISTINCT gram) AS v FROM occ GROUP BY n),
prof AS (
    SELECT occ.lang, occ.gram, occ.n, round(ln((occ.occurrences + 1) / (t.t + v.v)) * 1e12)::BIGINT AS s
    FROM occ JOIN t USING (lang, n) JOIN v USING (n)
),
langs AS (SELECT DISTINCT lang FROM prof),
fallback AS (
    SELECT langs.lang, v.n, round(ln(1 / (coalesce(t.t, 0) + v.v)) * 1e12)::BIGINT AS s
    FROM langs CROSS JOIN v LEFT JOIN t ON t.lang = langs.lang AND t.n = v.n
),
known AS (SELECT DISTINCT gram, n FROM prof),
docs AS (
    SELECT DISTINCT msg_id AS doc_id,
           regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[^\p{L}]+', ' ', 'g') AS s
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_ts) AS r FROM incoming_docs) WHERE r = 1)
    WHERE text IS NOT NULL
),
letters AS (SELECT doc_id, unnest(string_split(s, '')) AS c, generate_subscripts(string_split(s, ''), 1) AS i FROM docs),
triples AS (
    SELECT doc_id, c, lead(c) OVER w AS c2, lead(c, 2) OVER w AS c3 FROM letters WINDOW w AS (PARTITION BY doc_id ORDER BY i)
),
dgrams AS (SELECT doc_id, unnest([c, c || c2, c || c2 || c3]) AS gram, unnest([1, 2, 3]) AS n FROM triples),
kg AS (SELECT doc_id, gram, n, count(*) AS times FROM dgrams JOIN known USING (gram, n) GROUP BY ALL),
full_profiles AS (
    SELECT k.gram, f.lang, coalesce(p.s, f.s) AS s
    FROM known k JOIN fallback f USING (n) LEFT JOIN prof p ON p.lang = f.lang AND p.gram = k.gram
),
scores AS (
    SELECT doc_id, lang, sum(times * s) AS score FROM kg JOIN full_profiles USING (gram) GROUP BY ALL
),
best AS (
    SELECT doc_id, lang FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, lang ASC) AS r FROM scores) WHERE r = 1
)
,
first_delivery AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_ts) AS r FROM incoming_docs) WHERE r = 1
),
on_time AS (
    SELECT * FROM first_delivery WHERE event_ts IS NOT NULL AND arrival_ts <= event_ts + INTERVAL 6 HOUR
),
gaps AS (
    SELECT o.host, o.event_ts, coalesce(b.lang, 'unk') <> 'tr' AS is_foreign,
           CASE WHEN o.event_ts <= lag(o.event_ts) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
    FROM on_time o LEFT JOIN best b ON b.doc_id = o.msg_id
    WINDOW w AS (PARTITION BY o.host ORDER BY o.event_ts, o.msg_id)
),
bursts AS (
    SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT host, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*)::BIGINT AS n_msgs, count_if(is_foreign)::BIGINT AS n_foreign
FROM bursts
GROUP BY host, burst
