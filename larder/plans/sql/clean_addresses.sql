-- Latest version per address with title-cased city and district and trimmed street.
SELECT address_id, customer_id, trim(street) AS street, number,
  array_to_string(list_transform(string_split(lower(trim(district)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS district,
  array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
  state, postcode, unit, is_primary, starts_on, ends_on, is_active, created_at, updated_at, landing_run
FROM addresses
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1
