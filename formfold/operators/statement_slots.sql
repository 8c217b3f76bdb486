-- Monthly statement slots of each bank-statement post, counting back from the month it was posted (UTC).
WITH posts AS (
  SELECT DISTINCT ON (seq) seq, ts, browser_id, posted_id, cookie_id, form_name, page_path, terms_accepted, ca_ny,
    CASE WHEN plugin THEN coalesce(post_form_fields, post_fields, request_fields, CAST(MAP {} AS MAP(VARCHAR, VARCHAR)))
         ELSE coalesce(post_form_fields, CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) END AS fields,
    CASE WHEN post_form_fields IS NOT NULL THEN 'form_fields'
         WHEN plugin AND post_fields IS NOT NULL THEN 'fields'
         WHEN plugin AND request_fields IS NOT NULL THEN 'request_fields'
         ELSE 'none' END AS bag_source
  FROM (SELECT *, coalesce(is_ajax, false) AND contains(coalesce(action, ''), 'elementor') AS plugin FROM form_posts)
  ORDER BY seq
),
b AS (SELECT seq, ts, CASE WHEN coalesce(ca_ny, false) THEN 4 ELSE 3 END AS n
      FROM posts WHERE form_name = 'bank_statements_doc_form'),
s AS (SELECT seq, n, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS m0, unnest(range(1, n + 1)) AS slot FROM b)
SELECT seq, CAST(slot AS INTEGER) AS slot,
  CAST(m0 - to_months(CAST(n - slot AS INTEGER)) AS DATE) AS month,
  strftime(CAST(m0 - to_months(CAST(n - slot AS INTEGER)) AS DATE), '%b %Y') AS label
FROM s
