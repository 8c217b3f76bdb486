-- Posted social security numbers masked as NNN-NN-NNNN, with the form's validity rule.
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
d AS (SELECT seq, left(regexp_replace(fields['owner_ssn'], '[^0-9]', '', 'g'), 9) AS d
      FROM posts WHERE fields['owner_ssn'] IS NOT NULL)
SELECT seq,
  CASE WHEN length(d) >= 6 THEN d[1:3] || '-' || d[4:5] || '-' || d[6:]
       WHEN length(d) >= 4 THEN d[1:3] || '-' || d[4:]
       ELSE d END AS ssn,
  length(d) = 9 AND d[1:3] NOT IN ('000', '666') AND d[1:1] <> '9' AND d[4:5] <> '00' AND d[6:9] <> '0000' AS valid
FROM d
