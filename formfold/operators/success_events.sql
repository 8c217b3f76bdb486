-- The browser's form_success event for each distinct post of the seven labelled forms.
SELECT DISTINCT seq, ts + INTERVAL 1500 MILLISECOND AS event_ts, 'form_success' AS event,
  CASE form_name
    WHEN 'basic' THEN 'Basic Information Form'
    WHEN 'bank_statements_doc_form' THEN 'Business Revenue Verification Form'
    WHEN 'business_inform' THEN 'Business Information Form'
    WHEN 'owner_inform' THEN 'Owner Information Form'
    WHEN 'id_verification_form' THEN 'Identity Verification Form'
    WHEN 'voided_check_form' THEN 'Funding Account Information Form'
    WHEN 'application_form' THEN 'Submit application form'
  END AS form_label,
  page_path
FROM form_posts
WHERE form_name IN ('basic', 'bank_statements_doc_form', 'business_inform', 'owner_inform',
                    'id_verification_form', 'voided_check_form', 'application_form')
