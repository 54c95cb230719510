-- Every customer row with a usable id, cleaned.
WITH tidied AS (
    SELECT trim(regexp_replace(COLUMNS(*), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') FROM raw_customers
)
SELECT t.customer_id::BIGINT AS customer_code,
       nullif(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(t.customer_name, ' ')], ' '), '')
           AS shop_name,
       m.mapped_value AS city
FROM tidied t
LEFT JOIN value_maps m ON m.map_name = 'city' AND m.raw_value = t.city
WHERE regexp_full_match(t.customer_id, '[0-9]{1,18}')
