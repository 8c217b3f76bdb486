-- Posted ZIP codes cut to their first five digits.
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
vals AS (
  SELECT seq, 'business_zip' AS field, fields['business_zip'] AS value FROM posts
  UNION ALL
  SELECT seq, 'owner_zip', fields['owner_zip'] FROM posts
)
SELECT seq, field, left(regexp_replace(value, '[^0-9]', '', 'g'), 5) AS zip
FROM vals WHERE value IS NOT NULL
