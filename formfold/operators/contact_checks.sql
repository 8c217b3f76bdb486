-- Email, phone and terms checks of every basic post; errors in that order.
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
c AS (
  SELECT seq,
    coalesce(regexp_full_match(
      regexp_replace(fields['basic_email'], '^[\t\n\f\r ]+|[\t\n\f\r ]+$', '', 'g'),
      '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*'),
      false) AS email_ok,
    coalesce(length(left(regexp_replace(fields['basic_phone_number'], '[^0-9]', '', 'g'), 10)) = 10, false) AS phone_ok,
    coalesce(terms_accepted, false) AS terms_ok
  FROM posts WHERE form_name = 'basic'
),
e AS (
  SELECT seq, list_filter([CASE WHEN NOT email_ok THEN 'email' END, CASE WHEN NOT phone_ok THEN 'phone' END,
                           CASE WHEN NOT terms_ok THEN 'terms' END], lambda x: x IS NOT NULL) AS errors
  FROM c
)
SELECT seq, errors, len(errors) = 0 AS ok FROM e
