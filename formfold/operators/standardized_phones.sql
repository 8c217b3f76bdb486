-- Posted phone numbers masked as (NNN) NNN-NNNN from the first ten digits, valid with all ten.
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
  SELECT seq, 'basic_phone_number' AS field, fields['basic_phone_number'] AS value FROM posts
  UNION ALL
  SELECT seq, 'landlord_phone_number', fields['landlord_phone_number'] FROM posts
),
d AS (SELECT seq, field, left(regexp_replace(value, '[^0-9]', '', 'g'), 10) AS d FROM vals WHERE value IS NOT NULL)
SELECT seq, field,
  CASE WHEN length(d) = 0 THEN ''
       WHEN length(d) <= 3 THEN '(' || d
       WHEN length(d) <= 6 THEN '(' || d[1:3] || ') ' || d[4:]
       ELSE '(' || d[1:3] || ') ' || d[4:6] || '-' || d[7:] END AS formatted,
  length(d) = 10 AS valid
FROM d
