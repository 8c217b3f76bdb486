-- Distinct posts whose form is exactly one of the six application forms.
SELECT DISTINCT seq, form_name
FROM form_posts
WHERE form_name IN ('basic', 'bank_statements_doc_form', 'business_inform', 'owner_inform',
                    'id_verification_form', 'voided_check_form')
