-- The next application step of each distinct post of the six known forms.
SELECT seq, form_name, next_step, '/apply/?' || next_step AS redirect_path
FROM (
  SELECT DISTINCT seq, form_name,
    CASE form_name
      WHEN 'basic' THEN 'business-revenue-verification'
      WHEN 'bank_statements_doc_form' THEN 'business-info'
      WHEN 'business_inform' THEN 'owner-info'
      WHEN 'owner_inform' THEN 'identity-verification'
      WHEN 'id_verification_form' THEN 'voided-check-verification'
      WHEN 'voided_check_form' THEN 'thank-you-lr'
    END AS next_step
  FROM form_posts
  WHERE form_name IN ('basic', 'bank_statements_doc_form', 'business_inform', 'owner_inform',
                      'id_verification_form', 'voided_check_form')
)
