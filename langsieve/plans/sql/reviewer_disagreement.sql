-- Audited documents whose reviewers gave two or more distinct verdicts.
WITH a AS (
    SELECT doc_id, reviewer, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS v FROM audit_verdicts
)
SELECT doc_id,
       count(*)::BIGINT AS n_reviews,
       count(DISTINCT reviewer)::BIGINT AS n_reviewers,
       list_sort(list(DISTINCT v)) AS verdicts
FROM a
GROUP BY doc_id
HAVING count(DISTINCT v) >= 2
