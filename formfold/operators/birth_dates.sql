-- Typed birth dates of owner posts: MM/DD/YYYY mask, ISO text and validity as of the post's UTC year.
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
d AS (SELECT seq, ts, left(regexp_replace(fields['owner_birth1'], '[^0-9]', '', 'g'), 8) AS d
      FROM posts WHERE form_name = 'owner_inform' AND fields['owner_birth1'] IS NOT NULL),
m AS (SELECT seq, ts,
        CASE WHEN length(d) >= 5 THEN d[1:2] || '/' || d[3:4] || '/' || d[5:]
             WHEN length(d) >= 3 THEN d[1:2] || '/' || d[3:]
             ELSE d END AS masked
      FROM d),
p AS (SELECT *, string_split(masked, '/') AS parts FROM m)
SELECT seq, masked,
  CASE WHEN length(masked) > 0 AND len(parts) = 3 THEN
    (CASE WHEN length(parts[3]) < 2 THEN lpad(parts[3], 2, '0') ELSE parts[3] END) || '-' ||
    (CASE WHEN length(parts[1]) < 2 THEN lpad(parts[1], 2, '0') ELSE parts[1] END) || '-' ||
    (CASE WHEN length(parts[2]) < 2 THEN lpad(parts[2], 2, '0') ELSE parts[2] END)
  ELSE '' END AS iso,
  coalesce(length(masked) = 10
    AND try_strptime(masked, '%m/%d/%Y') IS NOT NULL
    AND TRY_CAST(masked[7:10] AS INTEGER) BETWEEN 1900 AND year(timezone('UTC', ts)), false) AS valid
FROM p
