-- Posted employer ids masked as NN-NNNNNNN from the first nine digits.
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
d AS (SELECT seq, left(regexp_replace(fields['business_ein'], '[^0-9]', '', 'g'), 9) AS d
      FROM posts WHERE fields['business_ein'] IS NOT NULL)
SELECT seq, CASE WHEN length(d) > 2 THEN d[1:2] || '-' || d[3:] ELSE d END AS ein FROM d
