-- Six rows per application: whether each conditional business field applies and holds a value.
SELECT submission_id, 'approximate_existing_balance' AS field,
       coalesce(mca_yes_no = 'yes', false) AS applies, approximate_existing_balance IS NOT NULL AS has_value
FROM applications
UNION ALL
SELECT submission_id, 'with_which_company', coalesce(mca_yes_no = 'yes', false),
       coalesce(with_which_company <> '', false)
FROM applications
UNION ALL
SELECT submission_id, 'monthly_rent_payment_amount', coalesce(location_rent_own = 'rent', false),
       monthly_rent_payment_amount IS NOT NULL
FROM applications
UNION ALL
SELECT submission_id, 'landlord_contact_name', coalesce(location_rent_own = 'rent', false),
       coalesce(landlord_contact_name <> '', false)
FROM applications
UNION ALL
SELECT submission_id, 'landlord_phone_number', coalesce(location_rent_own = 'rent', false),
       coalesce(landlord_phone_number <> '', false)
FROM applications
UNION ALL
SELECT submission_id, 'monthly_mortage_payment_amount',
       location_rent_own IS NULL OR location_rent_own IN ('', 'own'),
       monthly_mortage_payment_amount IS NOT NULL
FROM applications
