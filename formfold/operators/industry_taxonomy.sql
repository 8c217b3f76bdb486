-- Each industry parent with its sub-industries in form order.
SELECT parent, list(sub ORDER BY position, sub) AS subs, CAST(count(*) AS INTEGER) AS n_subs
FROM (SELECT DISTINCT parent, position, sub FROM industry_codes)
GROUP BY parent
