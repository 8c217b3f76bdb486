-- Street address, city, state and ZIP from address-autocomplete results; the last matching component wins.
SELECT lookup_id, submission_id, form_name,
  CASE WHEN address_components IS NOT NULL THEN formatted_address END AS address,
  CASE WHEN address_components IS NOT NULL THEN coalesce(
    list_filter(address_components, lambda c: coalesce(list_contains(c.types, 'locality'), false))[-1].long_name, '') END AS city,
  CASE WHEN address_components IS NOT NULL THEN coalesce(
    list_filter(address_components, lambda c: coalesce(list_contains(c.types, 'administrative_area_level_1'), false))[-1].short_name, '') END AS state,
  CASE WHEN address_components IS NOT NULL THEN coalesce(
    list_filter(address_components, lambda c: coalesce(list_contains(c.types, 'postal_code'), false))[-1].long_name, '') END AS zip
FROM place_lookups
