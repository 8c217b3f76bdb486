-- Each application's industry choice against the subs offered for its parent.
WITH taxonomy AS (
  SELECT parent, list(sub ORDER BY position, sub) AS subs
  FROM (SELECT DISTINCT parent, position, sub FROM industry_codes)
  GROUP BY parent
)
SELECT a.submission_id,
       coalesce(t.subs, CAST([] AS VARCHAR[])) AS options,
       coalesce(list_contains(t.subs, a.basic_industry_sub), false) AS industry_ok
FROM applications a
LEFT JOIN taxonomy t ON a.basic_industry_parent = t.parent
