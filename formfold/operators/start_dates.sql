-- Typed business start months: MM/YYYY mask, first-of-month text, rejected only for a month after the post's.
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
d AS (SELECT seq, ts, left(regexp_replace(fields['ownership_start_date1'], '[^0-9]', '', 'g'), 6) AS d
      FROM posts WHERE form_name = 'business_inform' AND fields['ownership_start_date1'] IS NOT NULL),
m AS (SELECT seq, ts, CASE WHEN length(d) > 2 THEN d[1:2] || '/' || d[3:] ELSE d END AS masked FROM d)
SELECT seq, masked, masked[4:7] || '-' || masked[1:2] || '-01' AS iso,
  NOT coalesce(TRY_CAST(masked[4:7] AS INTEGER) > year(timezone('UTC', ts))
    OR (TRY_CAST(masked[4:7] AS INTEGER) = year(timezone('UTC', ts))
        AND TRY_CAST(masked[1:2] AS INTEGER) > month(timezone('UTC', ts))), false) AS valid
FROM m
